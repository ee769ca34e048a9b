"""Versioned Parquet tables with a commit log.

Parquet files cannot be changed in place, and a job must never overwrite the table it
is reading. Every change is therefore written as a complete new version in its own
folder, and a small append-only commit log (JSON records written by Spark) names the
versions. A version becomes visible only when its ``committed`` record is written, so a
job that stops part-way leaves an orphan folder that no reader sees, and a restart
starts again from the last committed version. Old versions are kept for retries.

Layout under ``root``::

    <root>/<table>/_log/          one JSON record per event (started, committed, dropped)
    <root>/<table>/v000003-<run>/ the Parquet files of one version

With a ``database`` the current version of each table is also registered in the Spark
catalog as an external table, so SQL users can query it by name.

A change to a partitioned table writes only the partitions that it touches. The other
partitions of the new version are catalog partitions located in the folders that already
hold them. Each version is a catalog table of its own (``<table>_v000003_<run>``), in the
given database or in one named after the root folder, so frames read earlier stay valid.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("base_version", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("partition_by", T.ArrayType(T.StringType())),
    T.StructField("compression", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    # For a partitioned table: the version folder that holds each partition, such as day_hour=0108.
    T.StructField("partitions", T.MapType(T.StringType(), T.StringType())),
])
# What Spark calls the folder of the partition of NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class KeyViolation(ValueError):
    """A batch has a NULL key part or a key given twice."""


class Warehouse:
    """A folder of versioned tables; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._logs: dict[str, list[dict]] = {}
        # Versions of partitioned tables are catalog tables, also where no database is given.
        self._version_database = database or f"versions_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"
        if database:
            self._create_database(database)

    def _create_database(self, name: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.root}/_catalog'")

    # ---- log -------------------------------------------------------------------------
    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def log(self, name: str) -> list[dict]:
        """All log records of a table, oldest first (the log is tiny: one row per change).

        The log is read from storage once per table and then kept up to date in memory
        by this instance's own appends; one writer per table is assumed.
        """
        if name not in self._logs:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self._log_path(name)).collect()
            except AnalysisException:
                rows = []
            recs = [r.asDict() for r in rows]
            order = {"started": 0, "committed": 1, "dropped": 2}
            self._logs[name] = sorted(recs, key=lambda r: (r["version"] or 0, order[r["status"]]))
        return list(self._logs[name])

    def reload(self, name: str | None = None) -> None:
        """Forget cached logs so the next access reads storage again (after another writer)."""
        if name is None:
            self._logs.clear()
        else:
            self._logs.pop(name, None)

    def _append_log(self, name: str, **rec) -> None:
        rec.setdefault("ts_ms", int(time.time() * 1000))
        row = {f.name: rec.get(f.name) for f in LOG_SCHEMA.fields}
        self.log(name)
        (self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(self._log_path(name)))
        self._logs[name].append(row)

    def current(self, name: str) -> dict | None:
        """The latest committed version record, or None when absent or dropped."""
        cur = None
        for r in self.log(name):
            if r["status"] == "committed":
                cur = r
            elif r["status"] == "dropped":
                cur = None
        return cur

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def unfinished(self, name: str) -> list[dict]:
        """Runs that started a version and never committed it."""
        recs = self.log(name)
        done = {r["path"] for r in recs if r["status"] == "committed"}
        return [r for r in recs if r["status"] == "started" and r["path"] not in done]

    def committed_by(self, name: str, run_id: str) -> dict | None:
        """The committed version written by ``run_id``, if that run already finished."""
        hits = [r for r in self.log(name) if r["status"] == "committed" and r["run_id"] == run_id]
        return hits[-1] if hits else None

    # ---- read ------------------------------------------------------------------------
    def schema(self, name: str, version: dict | None = None) -> T.StructType:
        rec = version or self.current(name)
        if rec is None:
            raise LookupError(f"table {name} does not exist")
        return T.StructType.fromJson(json.loads(rec["schema_json"]))

    def read(self, name: str, version: dict | None = None) -> DataFrame:
        """The rows of the current (or the given) version, read with its stored schema."""
        rec = version or self.current(name)
        if rec is None:
            raise LookupError(f"table {name} does not exist")
        schema = T.StructType.fromJson(json.loads(rec["schema_json"]))
        if rec["partition_by"]:
            df = self.spark.table(self._version_table(name, rec))
        else:
            df = self.spark.read.schema(schema).parquet(rec["path"])
        # Partition columns come back last; restore the stored column order.
        return df.select(*[F.col(f"`{n}`") for n in schema.fieldNames()])

    # ---- write -----------------------------------------------------------------------
    def begin_version(self, name: str, schema: T.StructType, partition_by: list[str] | None = None,
                      run_id: str | None = None, base_version: int | None = None,
                      compression: str | None = None) -> dict:
        """Log the start of a new version and return its record; nothing is visible yet."""
        cur = self.current(name)
        known = [r["version"] for r in self.log(name) if r["version"] is not None]
        version = (max(known) + 1) if known else 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        part = list(partition_by) if partition_by is not None else (cur["partition_by"] if cur else None) or []
        codec = compression or (cur["compression"] if cur else None) or "snappy"
        rec = dict(version=version, run_id=run_id or uuid.uuid4().hex[:12], base_version=base_version, path=path,
                   schema_json=schema.json(), partition_by=part, compression=codec)
        self._append_log(name, status="started", **rec)
        return rec

    def commit_version(self, name: str, rec: dict) -> dict:
        """Make a version written at ``rec['path']`` the current one."""
        self._append_log(name, status="committed", **{k: v for k, v in rec.items() if k != "status"})
        self._register(name, rec)
        return {**rec, "status": "committed"}

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None, run_id: str | None = None,
                base_version: int | None = None, compression: str | None = None,
                sort_within: list[str] | None = None, repartition_by: list | None = None,
                range_by: list | None = None, kept: dict[str, str] | None = None) -> dict:
        """Write ``df`` as the next version of ``name`` and commit it.

        Without an order of its own, a partitioned table's rows are brought together by
        partition first, so that few tasks write to each; large partitions are split.
        ``kept`` adds partitions that stay in the folders of earlier versions.
        """
        rec = self.begin_version(name, df.schema, partition_by, run_id, base_version, compression)
        out = df
        if repartition_by:
            out = out.repartition(*repartition_by)
        if range_by:
            out = out.repartitionByRange(*range_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        if rec["partition_by"] and not (repartition_by or range_by or sort_within):
            out = out.hint("rebalance", *rec["partition_by"])
        w = out.write.mode("errorifexists").option("compression", rec["compression"])
        if rec["partition_by"]:
            w = w.partitionBy(*rec["partition_by"])
        w.parquet(rec["path"])
        if rec["partition_by"]:
            rec["partitions"] = {**(kept or {}), **self._written_partitions(name, rec)}
        return self.commit_version(name, rec)

    def create_if_absent(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> dict:
        """Create an empty table with ``schema`` unless it exists; returns the current record."""
        cur = self.current(name)
        if cur is not None:
            return cur
        return self.publish(name, self.spark.createDataFrame([], schema), partition_by=partition_by or [])

    def truncate(self, name: str) -> dict:
        """Publish an empty version with the same schema and partitioning (M7)."""
        cur = self.current(name)
        if cur is None:
            raise LookupError(f"table {name} does not exist")
        return self.publish(name, self.spark.createDataFrame([], self.schema(name)),
                            partition_by=cur["partition_by"], base_version=cur["version"])

    def drop(self, name: str) -> None:
        """Remove the table from the catalog and from readers' view (M8); absent is not an error.

        Data folders stay: they may still serve a retry or an audit.
        """
        cur = self.current(name)
        if cur is not None:
            self._append_log(name, status="dropped", run_id=None, version=cur["version"])
            for rec in self.log(name):
                if rec["status"] == "committed" and rec["partition_by"]:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self._version_name(name, rec)}")
        if self.database:
            self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")

    def upsert(self, name: str, batch: DataFrame, keys: list[str], run_id: str | None = None,
               partition_by: list[str] | None = None) -> dict:
        """Replace stored rows that share a key with ``batch``, add new keys, keep the rest.

        The batch must have no NULL key part and no key twice (raises ``KeyViolation``).
        The merge is one left-anti join plus a union. Of a partitioned table only the
        partitions that hold a key of the batch, or get one, are read and written.
        """
        check_keys(batch, keys)
        cur = self.current(name)
        if cur is None:
            return self.publish(name, batch, partition_by=partition_by, run_id=run_id)
        old, by = self.read(name, cur), cur["partition_by"]
        kept = None
        if by and partition_by in (None, by):
            touched = batch.select(*by)
            if not set(by) <= set(keys):
                touched = touched.unionByName(old.join(batch.select(*keys), keys, "left_semi").select(*by))
            old, kept = self._touched(name, cur, old, touched)
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*old.columns))
        return self.publish(name, merged, partition_by=partition_by, run_id=run_id, base_version=cur["version"], kept=kept)

    def delete(self, name: str, predicate: Column, run_id: str | None = None) -> dict:
        """Remove the rows for which ``predicate`` is true; NULL keeps a row (M6).

        Of a partitioned table only partitions with such rows are rewritten, and one left
        empty is gone. Without any such row the current version stays.
        """
        cur = self.current(name)
        if cur is None:
            raise LookupError(f"table {name} does not exist")
        old, kept = self.read(name, cur), None
        gone = F.coalesce(predicate, F.lit(False))
        if cur["partition_by"]:
            old, kept = self._touched(name, cur, old, old.where(gone).select(*cur["partition_by"]))
            if kept == cur["partitions"]:
                return cur
        return self.publish(name, old.where(~gone), run_id=run_id, base_version=cur["version"], kept=kept)

    def changed_partitions(self, name: str, since: dict, now: dict) -> set[str]:
        """Partitions that two versions of a partitioned table don't share, such as ``day_hour=0108``."""
        before, after = since["partitions"], now["partitions"]
        return {p for p in {*before, *after} if before.get(p) != after.get(p)}

    def in_partitions(self, name: str, rec: dict, folders: set[str]) -> Column:
        """True for rows of the partitions that have these folder names. Spark then reads no others."""
        if len(rec["partition_by"]) == 1:
            values = [partition_values(f)[rec["partition_by"][0]] for f in folders]
            column = F.col(rec["partition_by"][0])
            return column.isin([v for v in values if v is not None]) | (column.isNull() if None in values else F.lit(False))
        any_of = F.lit(False)
        for folder in sorted(folders):
            row = F.lit(True)
            for column, value in partition_values(folder).items():
                row = row & F.col(column).eqNullSafe(F.lit(value))
            any_of = any_of | row
        return any_of

    def _touched(self, name: str, cur: dict, old: DataFrame, values: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """The stored rows in the partitions of some values, and the other partitions' folders.

        The distinct values come to the driver: one for each partition that changes.
        """
        text = [F.col(c).cast("string") for c in cur["partition_by"]]
        found = {tuple(v or None for v in r) for r in values.select(*text).distinct().collect()}  # Empty text is stored as NULL.
        folders = {p for p in cur["partitions"] if tuple(partition_values(p).values()) in found}
        return old.where(self.in_partitions(name, cur, folders)), {
            p: at for p, at in cur["partitions"].items() if p not in folders}

    def rewrite(self, name: str, transform=None, compression: str | None = None) -> dict:
        """Publish ``transform(current rows)`` (or the same rows) keeping partitioning."""
        cur = self.current(name)
        if cur is None:
            raise LookupError(f"table {name} does not exist")
        df = self.read(name, cur)
        if transform is not None:
            df = transform(df)
        return self.publish(name, df, partition_by=cur["partition_by"], base_version=cur["version"],
                            compression=compression)

    # ---- catalog ---------------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _version_name(self, name: str, rec: dict) -> str:
        return f"`{self._version_database}`.`{name}_{rec['path'].rpartition('/')[2].replace('-', '_')}`"

    def _create_table(self, table: str, rec: dict) -> None:
        """An external catalog table over a version's folder, without partitions yet."""
        schema = T.StructType.fromJson(json.loads(rec["schema_json"]))
        part = rec["partition_by"] or []
        cols = [f for f in schema.fields if f.name not in part] + [f for f in schema.fields if f.name in part]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in part)})" if part else ""
        self.spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet{parts} LOCATION '{rec['path']}'")

    def _add_partitions(self, table: str, partitions: dict[str, str]) -> None:
        """Tell the catalog which folder holds each partition."""
        quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        specs = [(", ".join(f"`{c}` = {'null' if v is None else quoted(v)}" for c, v in partition_values(p).items()),
                  quoted(f"{at}/{p}")) for p, at in sorted(partitions.items())]
        for start in range(0, len(specs), 1000):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
                f"PARTITION ({spec}) LOCATION {at}" for spec, at in specs[start:start + 1000]))

    def _written_partitions(self, name: str, rec: dict) -> dict[str, str]:
        """The partitions that were written to a version's own folder."""
        self._create_database(self._version_database)
        table = self._version_name(name, rec)
        self._create_table(table, rec)
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        return {r[0]: rec["path"] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def _version_table(self, name: str, rec: dict) -> str:
        """The catalog table of one version, made first where another session's catalog had it."""
        table = self._version_name(name, rec)
        if not self.spark.catalog.tableExists(table):
            self._create_database(self._version_database)
            self._create_table(table, rec)
            self._add_partitions(table, rec["partitions"])
        return table

    def _register(self, name: str, rec: dict) -> None:
        if rec["partition_by"]:
            self._add_partitions(self._version_table(name, rec), rec["partitions"])
        if not self.database:
            return
        schema, q = T.StructType.fromJson(json.loads(rec["schema_json"])), self.qualified(name)
        if not rec["partition_by"] and self.spark.catalog.tableExists(q) and (
                self.spark.table(q).schema.simpleString() == schema.simpleString()):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{rec['path']}'")  # Readers by name always find the table.
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        self._create_table(q, rec)
        if rec["partition_by"]:
            self._add_partitions(q, rec["partitions"])

    def catalog_tables(self) -> list[str]:
        if not self.database:
            return []
        return [t.name for t in self.spark.catalog.listTables(self.database)]


def partition_values(folder: str) -> dict[str, str | None]:
    """The column values that a partition's folder name, such as ``year=2026/day_hour=0108``, stands for."""
    pairs = (part.partition("=") for part in folder.split("/"))
    return {unquote(column): None if value == NULL_PARTITION else unquote(value) for column, _, value in pairs}


def check_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise ``KeyViolation`` when a key part is NULL or a key appears twice in ``batch``."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_key).alias("_null"))
           .where((F.col("_n") > 1) | F.col("_null")).limit(1).collect())
    if bad:
        raise KeyViolation(f"batch has a NULL or repeated key: {bad[0].asDict()}")
