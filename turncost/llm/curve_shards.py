"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into levels of about equal numbers of rows. A document's levels are a
cell of a grid, and the Hilbert curve visits the grid so that neighbours on it are
neighbours in every column. Shards are runs of that order, so a filter on any of the
columns can skip most of them by the columns' ranges. Equal texts stay in one shard.
"""

from __future__ import annotations

import os
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch
from turncost.llm.totals import with_running_total

LEVEL_BITS = 4


def curve_steps(dims: int) -> list[int]:
    """The curve's rule as a table: for each state and corner of a cube, the corner's turn and the next state.

    A state is the corner at which the curve enters a cube and the axis along which it
    leaves. Corners are visited in Gray code order, seen from that state; entry ``state *
    2^dims + corner`` is ``turn + 2^dims * next state``.
    """
    size, mask = 1 << dims, (1 << dims) - 1
    turned = lambda x, by: (x << by % dims | x >> (dims - by % dims)) & mask
    gray = lambda n: n ^ n >> 1
    turn_of = {gray(n): n for n in range(size)}
    steps = []
    for state in range(size * dims):
        entry, axis = divmod(state, dims)
        for corner in range(size):
            turn = turn_of[turned(corner ^ entry, 2 * dims - axis - 1)]
            enters = gray(2 * ((turn - 1) // 2)) if turn else 0
            flips = turn if turn % 2 else turn - 1
            along = 0 if turn == 0 else (~flips & flips + 1).bit_length() - 1
            to = (entry ^ turned(enters, axis + 1)) * dims + (axis + along + 1) % dims
            steps.append(turn + size * to)
    return steps


def hilbert_index(levels: list[Column], bits: int = LEVEL_BITS) -> Column:
    """The place of a grid cell on the curve, from its level in each dimension."""
    dims = len(levels)
    size = 1 << dims
    steps = F.lit(curve_steps(dims))

    def step(at: Column, bit: Column) -> Column:
        corner = F.lit(0)
        for k, level in enumerate(levels):
            corner = corner + (1 << k) * (F.floor(level / F.pow(F.lit(2), bit)).cast("int") % 2)
        taken = F.get(steps, at["state"] * size + corner)
        return F.struct((at["place"] * size + taken % size).cast("int").alias("place"),
                        F.floor(taken / size).cast("int").alias("state"))

    return F.aggregate(F.array(*(F.lit(b) for b in reversed(range(bits)))),
                       F.struct(F.lit(0).alias("place"), F.lit(0).alias("state")), step, lambda at: at["place"])


def _as_number(column: str, least: str | None, most: str | None) -> Column:
    """Strings as numbers in the same order: the six bytes after what all values begin with."""
    shared = len(os.path.commonprefix([(least or "").encode(), (most or "").encode()]))
    return F.conv(F.rpad(F.substring(F.hex(column), 2 * shared + 1, 12), 12, "0"), 16, 10).cast("double")


def with_curve(df: DataFrame, dimensions: list[str], bits: int = LEVEL_BITS) -> DataFrame:
    """Add ``curve``: the place of each row's cell on the Hilbert curve through ``dimensions``.

    String and numeric columns may be mixed. Levels end at approximate quantiles of the whole
    table; nulls belong to the lowest level. ``df`` is read three times: save it first.
    """
    texts = [c for c in dimensions if df.schema[c].dataType.typeName() == "string"]
    ends = df.agg(F.count(F.lit(1)), *(f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max))).head()
    numbers = {c: _as_number(c, ends[f"min_{c}"], ends[f"max_{c}"]) if c in texts else F.col(c).cast("double")
               for c in dimensions}
    parts = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.select(*(numbers[c].alias(f"c{k}") for k, c in enumerate(dimensions))).approxQuantile(
        [f"c{k}" for k in range(len(dimensions))], parts, 0.002)
    levels = [sum(((F.coalesce(numbers[c], F.lit(float("-inf"))) > cut).cast("int") for cut in own), F.lit(0))
              for c, own in zip(dimensions, cuts, strict=True)]
    named = df.select("*", *(level.alias(f"_level{k}") for k, level in enumerate(levels)))
    return named.withColumn("curve", hilbert_index([F.col(f"_level{k}") for k in range(len(levels))], bits)).drop(
        *(f"_level{k}" for k in range(len(levels))))


def _with_place(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one along the curve. ``df`` must be saved."""
    # One row per occupied cell of the grid, 4096 at most for three dimensions.
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("curve").agg(F.sum(value).alias("_sum")).select(
        "curve", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    ordered = with_running_total(df, "curve", "_order", ["digest"], value, "_ahead")
    return ordered.join(F.broadcast(starts), "curve").withColumn(out, F.col("_start") + F.col("_ahead")).drop("_start", "_ahead")


class ShardPlan:
    """How many rows of each kind every shard takes, so that groups stay whole and row counts even.

    ``inside`` has the rows of the groups that lie within each shard's run of the curve, and
    ``across`` the digest, shard and rows of the group that crosses each run's end, if one does.
    Such a group moves as a whole to the nearest shard that has room beside the groups inside
    it; only where none has, it is split. Single documents fill up the shards.
    """

    def __init__(self, total: int, shards: int, inside: dict[int, int], across: list[tuple[str, int, int]]):
        starts = [-(-total * s // shards) for s in range(shards + 1)]
        free = [end - start - inside.get(s, 0) for s, (start, end) in enumerate(zip(starts, starts[1:]))]
        self.inside = [inside.get(s, 0) for s in range(shards)]
        self.inside_before = [sum(self.inside[:s]) for s in range(shards)]
        self.moved: dict[str, tuple[int, int]] = {}
        self.split: list[str] = []
        for digest, home, rows in sorted(across, key=lambda group: (-group[2], group[1])):
            room = [s for s in range(shards) if free[s] >= rows]
            if room:
                to = min(room, key=lambda s: (abs(s - home), s))
                self.moved[digest] = to, starts[to + 1] - starts[to] - free[to]
                free[to] -= rows
            else:
                self.split.append(digest)
        self.singles_before = [sum(free[:s]) for s in range(shards)]
        self.singles_from = [starts[s + 1] - starts[s] - free[s] for s in range(shards)]


def sharded(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = ("source", "lang", "size")) -> DataFrame:
    """doc_id, size, text_crc32, curve, shard and slot of every document, and the dimensions.

    ``size`` is the text's UTF-8 bytes plus 16. Row counts of shards differ by one at most, and
    documents with equal texts share a shard, unless there are more of them than fit beside
    the other groups of any shard. Texts are ordered by curve place, a group by the first of
    its documents, and within a cell by a hash; ``slot`` counts from 0 within a shard, groups
    first. Null texts have no bytes and equal empty ones; null dimensions belong to the
    lowest level. Repeated rows stand side by side.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    others = [c for c in dimensions if c != "size"]
    rows = scratch.save(docs.select("doc_id", *others, (F.octet_length(text) + 16).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")), "rows")
    cells = scratch.save(with_curve(rows, list(dimensions)).withColumns(
        {"_order": F.xxhash64("doc_id"), "_one": F.lit(1)}), "cells")
    texts = scratch.save(cells.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("curve").alias("curve")).withColumn(
        "_order", F.xxhash64("digest")), "texts")
    total = texts.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    placed = scratch.save(_with_place(texts, "n", "place").withColumn("home", F.expr(f"int(place * {int(shards)} div {total or 1})")), "places")
    groups = placed.where("n > 1").withColumn(
        "across", F.expr(f"place + n > ((home + 1) * {total}L + {int(shards) - 1}) div {int(shards)}"))
    # One row for each shard, and at most one group that crosses its end.
    inside = {r["home"]: r["n"] for r in groups.where("not across").groupBy("home").agg(F.sum("n").alias("n")).collect()}
    plan = ShardPlan(total, shards, inside, [tuple(r) for r in groups.where("across").select("digest", "home", "n").collect()])

    single = (F.col("n") == 1) | F.col("digest").isin(plan.split)
    kinds = scratch.save(placed.withColumn("single", single).withColumn("singles", F.when(single, F.col("n")).otherwise(0)).withColumn(
        "grouped", F.when(single | F.col("digest").isin([*plan.moved]), 0).otherwise(F.col("n"))), "kinds")
    ahead = scratch.save(_with_place(kinds, "singles", "singles_ahead"), "singles")
    units = _with_place(ahead, "grouped", "grouped_ahead").select("digest", "home", "single", "singles_ahead", "grouped_ahead")
    # Within a group by a hash of doc_id, also where a third of all documents are equal.
    ranked = with_running_total(cells, "digest", "_order", ["doc_id"], "_one", "_within").join(units, "digest")

    of = lambda numbers, shard: F.get(F.array(*map(F.lit, numbers)), shard)
    place = F.col("singles_ahead") + F.col("_within")
    filled = sum(((place >= first).cast("int") for first in plan.singles_before[1:]), F.lit(0))
    shard, slot = F.col("home"), F.col("grouped_ahead") - of(plan.inside_before, F.col("home")) + F.col("_within")
    for digest, (to, first) in plan.moved.items():
        moved = F.col("digest") == digest
        shard, slot = F.when(moved, F.lit(to)).otherwise(shard), F.when(moved, first + F.col("_within")).otherwise(slot)
    return (ranked.withColumn("_filled", filled)
            .withColumn("shard", F.when(F.col("single"), F.col("_filled")).otherwise(shard).cast("int"))
            .withColumn("slot", F.when(F.col("single"), place - of(plan.singles_before, F.col("_filled"))
                                       + of(plan.singles_from, F.col("_filled"))).otherwise(slot).cast("long"))
            .select("doc_id", *others, "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, path: str, **options) -> str:
    """Write the documents as one folder of Parquet files per shard, each by slot; returns the folders' column name.

    That is ``shard``, or with a number after it where the documents have such a column.
    """
    names = {c.lower() for c in docs.columns}
    column = next(c for c in chain(["shard"], (f"shard_{k}" for k in count(2))) if c not in names)
    places = sharded(docs, **options).groupBy("doc_id").agg(F.min(F.struct("shard", "slot")).alias("at"))
    rows = docs.select(F.struct("*").alias("row"))
    (rows.join(places, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))).repartitionByRange("at").sortWithinPartitions("at")
     .select("row.*", F.col("at.shard").alias(column)).write.partitionBy(column).parquet(path))
    return column
