"""Columns that are computed once per row, however many later expressions read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that later filters and projections read but don't compute again.

    Spark copies the expression of an ordinary column into every filter on it. These come out of
    a generator, where that can't happen, and which also starts a new method of generated code:
    Java runs methods above 8000 bytes uncompiled, many times slower.
    """
    computed = df.select("*", *(c.alias(f"_{n}") for n, c in columns.items()))
    once = F.inline_outer(F.array(F.struct(*(F.col(f"_{n}").alias(n) for n in columns))))
    return computed.select(*df.columns, once)
