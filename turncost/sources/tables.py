"""Schema conformance (P7) and append-only warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name and type ``df``'s columns by position to ``schema`` (extra columns are an error)."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not fit a schema of {len(schema.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def create_append_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """Create an external Parquet catalog table at ``path`` unless it exists."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{path}'")


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a catalog table by column position, never rewriting earlier rows."""
    schema = df.sparkSession.table(table).schema
    conform(df, schema).write.insertInto(table)


def read_costs(source, table: str = "turn_costs", columns: list[str] | None = None, where=None) -> DataFrame:
    """Stored costs from a ``Warehouse`` (current version) or a catalog table name (S3).

    ``columns`` and ``where`` (a Column or SQL text) are applied to the scan, so Catalyst
    pushes them into the Parquet reader.
    """
    from turncost.sources.warehouse import Warehouse

    df = source.read(table) if isinstance(source, Warehouse) else source.table(table)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Expose DataFrames to SQL as temporary views named by keyword."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
