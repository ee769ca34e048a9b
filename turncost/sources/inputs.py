"""Typed readers for the project's input tables (S2 and friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turncost import schemas

# Tables whose rows carry heavy per-row work (JSON tracks, point snapping).
_SPREAD = {"trips", "travel_archive"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    A large table already arrives in many file splits and passes through unchanged; a
    small file with a single row group would otherwise run its whole decode in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    df = spark.read.schema(schemas.INPUTS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in _SPREAD else df


def read_trips(spark: SparkSession, table_or_path: str) -> DataFrame:
    """Trips from a catalog table (``db.table``) or a Parquet path."""
    if "/" in table_or_path:
        return spread(spark.read.schema(schemas.TRIPS).parquet(table_or_path))
    return spread(spark.table(table_or_path))
