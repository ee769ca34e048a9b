"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to one row
per digest, anti-joined to the index bucket by bucket, and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch


# Digests in a bucket of an index over a whole table, and how many buckets it has at least.
BUCKET_ROWS, LEAST_BUCKETS = 1_000_000, 32


class DigestIndex:
    """The digests seen so far, each with the document that stays for it.

    ``path`` lies in shared storage and outlives the session; opening it again goes on with
    what it holds, in the buckets that it was made with. Adding the same rows twice changes
    nothing, so a failed load can be redone. ``close`` takes it out of the session's catalog.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self._spark = spark
        self._table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        layout = f"{path}/_layout"  # Spark doesn't take such a folder for data.
        try:
            buckets = spark.read.schema("buckets int").json(layout).head()[0]
        except AnalysisException:
            spark.createDataFrame([(int(buckets),)], "buckets int").coalesce(1).write.json(layout)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")

    def close(self) -> None:
        """Remove the index's name from the catalog; its files stay."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def rows(self) -> DataFrame:
        """digest and keep_id of everything indexed."""
        return self._spark.table(self._table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests (columns digest, doc_id) that the index lacks, with their largest doc_id."""
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        new.join(self.rows().select("digest").hint("merge"), "digest", "left_anti").write.insertInto(self._table)


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of the UTF-8 text; null counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def copies(docs: DataFrame, loads: int = 2) -> DataFrame:
    """doc_id, digest, keep_id, group_size and kept of every document.

    The documents enter a new index in ``loads`` id ranges, newest first, so that the row with
    the largest doc_id stays. Rows repeated with one doc_id all count, and all are kept if
    that id stays; a group that has only null ids keeps all its rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "digests")
    found = scratch.save(digests(docs), "digests")
    least, most, count = found.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).head()
    index = DigestIndex(spark, scratch.path("index"), buckets=max(LEAST_BUCKETS, -(-count // BUCKET_ROWS)))
    edges = [] if least is None else [most - (most - least + 1) * k // loads for k in range(loads)]
    for top, bottom in zip(edges, [*edges[1:], None], strict=False):
        index.add(found.filter((F.col("doc_id") <= top) & (F.lit(True) if bottom is None else F.col("doc_id") > bottom)))
    index.add(found.filter("doc_id IS NULL"))
    sizes = found.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = scratch.save(sizes.join(index.rows(), "digest"), "groups")
    index.close()
    return found.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
