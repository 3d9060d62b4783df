"""The console layout ``[%-5p]%d{HH:mm:ss,SSS}, [%t:%-c{1}@%L], %m%n``: render and parse.

Rendering and parsing are pure column expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerscope.functions.timeutil import time_of_day

# A record line of the layout. Groups: level (padded to 5), time of day,
# thread (shortest match), logger short name, caller line or '?', message.
# (?s) lets '.' cross newlines and U+2028 inside messages.
RECORD_LINE_PATTERN = (
    r"(?s)^\[(TRACE|DEBUG|INFO |WARN |ERROR|FATAL)\]"
    r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}), "
    r"\[(.*?):([^:@]*)@(\d{1,9}|\?)\], (.*)$"
)

# Time of day as the layout prints it: milliseconds are truncated, not rounded.

# A classpath line printed by the launcher ends with this entry.
CLASSPATH_SUFFIX = ";conf"

PARSED_FIELDS = ("level", "time_of_day", "thread", "logger", "line_no", "message")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (lines of CRLF captures end in ``\\r``)."""
    col = _c(line)
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.char_length(col) - 1)).otherwise(col)


def logger_short_name(logger: Column | str) -> Column:
    """Text after the last '.', or the whole logger name when it has no dot."""
    return F.substring_index(_c(logger), ".", -1)


def render_line(
    level: Column | str = "level",
    ts: Column | str = "ts",
    thread: Column | str = "thread",
    logger: Column | str = "logger",
    line_no: Column | str = "line_no",
    message: Column | str = "message",
) -> Column:
    """One console line per record; never null.

    ``%-5p`` pads to five characters but never truncates, so the level is
    padded with ``repeat`` rather than ``rpad``. A null level renders as five
    spaces, a null caller line as ``?`` and a null message as ''.
    """
    lvl = F.coalesce(_c(level), F.lit(""))
    padded = F.concat(lvl, F.repeat(F.lit(" "), F.greatest(F.lit(0), 5 - F.char_length(lvl))))
    return F.concat(
        F.lit("["),
        padded,
        F.lit("]"),
        F.coalesce(time_of_day(ts), F.lit("")),
        F.lit(", ["),
        F.coalesce(_c(thread), F.lit("")),
        F.lit(":"),
        F.coalesce(logger_short_name(logger), F.lit("")),
        F.lit("@"),
        F.coalesce(_c(line_no).cast("string"), F.lit("?")),
        F.lit("], "),
        F.coalesce(_c(message), F.lit("")),
    )


# The same test in two cheap steps. A record line starts with a fixed-width
# head (level, time, ", [") of HEAD_LENGTH characters; the rest must contain
# the caller separator ":<logger>@<line>], ". The shortest thread is the text
# before the first place where that separator matches.
HEAD_LENGTH = 22
RECORD_HEAD_PATTERN = r"\A\[(?:TRACE|DEBUG|INFO |WARN |ERROR|FATAL)\](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}, \[\z"
THREAD_AND_COLON_PATTERN = r"(?s)\A(.*?:)[^:@]*@(?:\d{1,9}|\?)\], "
_REST = 1 << 30


def record_head_ok(clean_line: Column | str) -> Column:
    return _c(clean_line).substr(1, HEAD_LENGTH).rlike(RECORD_HEAD_PATTERN)


def record_rest(clean_line: Column | str) -> Column:
    return F.substring(_c(clean_line), HEAD_LENGTH + 1, _REST)


def thread_and_colon(clean_line: Column | str) -> Column:
    """The thread plus the colon that ends it, or '' when the rest has no caller separator."""
    return F.regexp_extract(record_rest(clean_line), THREAD_AND_COLON_PATTERN, 1)


def is_record_line(clean_line: Column | str) -> Column:
    """True when a line (already stripped of one trailing CR) follows the layout."""
    return record_head_ok(clean_line) & (thread_and_colon(clean_line) != "")


def fields_from_parts(clean_line: Column | str, tc: Column | str, parsed: Column | str) -> dict[str, Column]:
    """The six fields, given the line and its thread-and-colon prefix; null unless ``parsed``.

    Past the thread only plain string splits are needed: the logger ends at
    the first '@', the caller line at the first '], ', and the message is the
    rest, so no regular expression runs again.
    """
    line, tc, ok = _c(clean_line), _c(tc), _c(parsed)
    tail = F.substring(record_rest(line), 1, _REST).substr(F.char_length(tc) + 1, F.lit(_REST))
    logger = F.substring_index(tail, "@", 1)
    after = tail.substr(F.char_length(logger) + 2, F.lit(_REST))
    number = F.substring_index(after, "], ", 1)
    return {
        "level": F.when(ok, F.rtrim(line.substr(2, 5))),
        "time_of_day": F.when(ok, line.substr(8, 12)),
        "thread": F.when(ok, tc.substr(F.lit(1), F.char_length(tc) - 1)),
        "logger": F.when(ok, logger),
        "line_no": F.when(ok, number.try_cast("int")),
        "message": F.when(ok, after.substr(F.char_length(number) + 4, F.lit(_REST))),
    }


def time_of_day_ms(time_of_day: Column | str) -> Column:
    """Milliseconds since midnight of an ``HH:mm:ss,SSS`` string."""
    t = _c(time_of_day)
    return (
        t.substr(1, 2).cast("int") * 3_600_000
        + t.substr(4, 2).cast("int") * 60_000
        + t.substr(7, 2).cast("int") * 1_000
        + t.substr(10, 3).cast("int")
    ).cast("long")
