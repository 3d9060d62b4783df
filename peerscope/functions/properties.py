"""Logging properties files, read the way the logger reads them.

Rules: blank, white-space-only and comment ('#' or '!') lines are skipped;
the key ends at the first '=', ':' or white space; white space around the
separator is skipped; the value keeps trailing spaces; the last line with a
key wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around keys: space, tab, form feed, and CR from files with CRLF endings.
_WS = r"[ \t\f\r]"
KEY_PATTERN = rf"(?s)^{_WS}*([^=:\s]*)"
VALUE_PATTERN = rf"(?s)^{_WS}*[^=:\s]*{_WS}*[=:]?{_WS}*(.*)\z"

ROOT_LOGGER_KEY = "log4j.rootLogger"
CONSOLE_THRESHOLD_KEY = "log4j.appender.CONSOLE.Threshold"
# Names no appender, so the logger ignores it; reported, never applied.
BARE_THRESHOLD_KEY = "log4j.appender.Threshold"
PATTERN_KEY = "log4j.appender.CONSOLE.layout.ConversionPattern"

# Level a root logger gets when the file sets none (or an unusable one).
DEFAULT_ROOT_LEVEL = "DEBUG"


def is_property_line(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(col, rf"^{_WS}+", "")
    return (body != "") & ~body.startswith("#") & ~body.startswith("!")


def property_key(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(col, KEY_PATTERN, 1)


def property_value(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(col, VALUE_PATTERN, 1)
