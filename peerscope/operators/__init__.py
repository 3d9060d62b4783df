"""DataFrame operators: level filter, layout render/parse, event dedupe, ordered scans."""

from peerscope.operators.core import (
    distinct_events,
    log_format,
    log_level_filter,
    log_parse,
)

__all__ = ["distinct_events", "log_format", "log_level_filter", "log_parse"]
