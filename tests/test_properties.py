"""Reading of single properties lines, with results written by hand."""

import pytest

from peerscope.functions.properties import is_property_line, property_key, property_value

LINES = [
    ("a.b = one two  ", True, "a.b", "one two  "),
    ("k:\u2028v", True, "k", "\u2028v"),
    ("k=v\r", True, "k", "v\r"),
    ("\r", False, None, None),
    (" \t\f", False, None, None),
    ("! note", False, None, None),
    ("flag", True, "flag", ""),
]


@pytest.mark.parametrize("text,counts,key,value", LINES)
def test_line(spark, text, counts, key, value):
    row = spark.createDataFrame([(text,)], "text string").select(is_property_line("text"), property_key("text"), property_value("text")).first()
    assert row[0] == counts
    if counts:
        assert (row[1], row[2]) == (key, value)
