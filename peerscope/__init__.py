"""peerscope: Spark jobs over the logs of services that run as numbered peers.

The library reads two kinds of log data:

* collector records (``log_events``): structured rows with level, thread,
  logger, caller line and message, delivered at least once;
* captured console output (``peer_lines``): the text each peer process
  printed through the console layout ``[%-5p]%d{HH:mm:ss,SSS}, [%t:%-c{1}@%L], %m%n``.

Everything is expressed with DataFrame / SQL / Structured Streaming
operators so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"

from peerscope.operators.core import log_format, log_level_filter, log_parse
from peerscope.sources.text import log_read, log_write
from peerscope.streaming.jobs import log_stream

__all__ = ["log_level_filter", "log_format", "log_parse", "log_write", "log_read", "log_stream"]
