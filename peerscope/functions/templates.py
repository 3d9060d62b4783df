"""Message templates: the message with hex values and numbers masked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '0x' plus hex digits is masked first, then every maximal run of ASCII digits.
HEX_PATTERN = r"0x[0-9a-fA-F]+"
NUMBER_PATTERN = r"[0-9]+"
HEX_MASK = "<hex>"
NUMBER_MASK = "<num>"


def message_template(message: Column | str) -> Column:
    """Template of a message; null for a null message, '' for ''."""
    col = F.col(message) if isinstance(message, str) else message
    return F.regexp_replace(F.regexp_replace(col, HEX_PATTERN, HEX_MASK), NUMBER_PATTERN, NUMBER_MASK)
