"""Words: runs of characters other than space, tab, line feed, vertical tab, form feed and return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP, -1), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    A higher-order function evaluates an outer expression again for every element; binding
    it as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]
