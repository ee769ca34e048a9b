"""Running totals over groups of any size, without putting a group into one task.

Rows get an order by a 64-bit hash. The hash's top bits cut each group into ranges of about
equal size; a window adds up within each range, and the ranges' sums are added up apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def with_running_total(df: DataFrame, group: str, order: str, ties: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group before this one.

    ``group`` must not be null; ``order`` is a 64-bit hash column, read as unsigned. Rows
    equal in ``order`` and all ``ties`` may swap places. ``df`` is read twice: save it first.
    """
    before = (Window.unboundedPreceding, -1)
    ranged = df.withColumn("_range", F.shiftrightunsigned(order, 64 - RANGE_BITS).cast("int"))
    inside = Window.partitionBy(group, "_range").orderBy(order, *ties).rowsBetween(*before)
    across = Window.partitionBy(group).orderBy("_range").rowsBetween(*before)
    starts = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum")).select(
        group, "_range", F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_start"))
    return (ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, "_range"])
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_range", "_start", "_inside"))
