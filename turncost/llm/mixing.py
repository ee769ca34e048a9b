"""Mixing sources to target weights.

Documents get a hash-random order within their source. Running totals of their word
counts, added up range by range, show where the source's budget ends; sources with more
budget than words are repeated in whole passes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch
from turncost.llm.totals import with_running_total
from turncost.llm.words import WORD, words


def targets(sizes: DataFrame, weights: tuple[float, ...], most_passes: int) -> DataFrame:
    """One row per source with its number, source_size and target.

    Sources in code point order, null last, take the weights in turn and share all words.
    No target exceeds ``most_passes`` times its source; the excess goes to the others by
    weight. That is the level L with sum(min(limit, L * weight)) = total. Ordered by limit
    per weight, L is the largest of (total - limits before) / (weights from here on).
    The table has one row per source, so these windows run over sources, not documents.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "number")
    share = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("number") % len(weights) + 1)
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (per_source.withColumn("number", F.row_number().over(ordered) - 1)
            .withColumn("weight", share)
            .withColumn("most", most_passes * F.col("source_size").cast("double"))
            .withColumn("before", F.coalesce(F.sum("most").over(
                fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("rest", F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", F.max((F.col("total") - F.col("before")) / F.col("rest")).over(everything))
            .select("source", "number", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: int = 3, seed: int = 17) -> DataFrame:
    """doc_id, source, size, source_size, target and taken words of every document.

    Each source's taken words add up to its target, rounded: whole passes over the source,
    then documents in hash order until the budget ends, the last one cut at it. The order
    depends on doc_id and seed alone, so reruns agree. Null and empty texts have size 0 and
    are never taken; null sources form a source of their own; repeated rows count each.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = scratch.save(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")),
                         "sizes")
    sources = scratch.save(targets(sizes, weights, most_passes), "targets")
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sizes["source"], "size", "number", "source_size", "target",
        F.xxhash64("doc_id", F.lit(seed)).alias("_order"))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    cut = F.least(F.greatest(budget - F.col("_passes") * F.col("source_size") - F.col("_ahead"), F.lit(0)), "size")
    return (with_running_total(placed, "number", "_order", ["doc_id", "size"], "size", "_ahead")
            .withColumn("_passes", passes)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_passes") * F.col("size") + cut).cast("long").alias("taken")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, all its columns kept.

    The one document of a source at which the budget ends appears once more with the words
    that still fit; ``n_chars``, if there, follows its text. Rows that share a doc_id and a
    source share one count of taken words.
    """
    taken = mix(docs, **options).groupBy("doc_id", "source", "size").agg(F.max("taken").alias("taken")).filter("taken > 0")
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    copies = taken.select("doc_id", "source", "size", F.explode(F.concat(
        F.array_repeat(F.col("size"), whole),
        F.filter(F.array(F.col("taken") % F.col("size")), lambda n: n > 0))).alias("words"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                       F.size(words(F.col("text"))).cast("long").alias("_size"))
    counted = rows.join(copies, rows["_id"].eqNullSafe(copies["doc_id"]) & rows["_source"].eqNullSafe(copies["source"])
                        & (rows["_size"] == copies["size"]))
    text = F.when(F.col("words") == F.col("_size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), 0), 1,
                             F.col("words").cast("int")), ""))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return counted.select(row.alias("row")).select("row.*")
