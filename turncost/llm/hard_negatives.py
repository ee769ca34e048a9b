"""Hard negatives for contrastive training, by bounds on inner products from segment summaries.

Of every vector, cut into short segments, the mean and deviation of each segment are stored.
For one segment of two vectors, the product of the means times its width, plus or minus the
product of the deviations, bounds the inner product; summed over the segments, so is the
whole score. Neighbouring segments merge into longer ones without the vector. A search begins
with the longest, leaves out vectors whose bounds rule them out, and refines the rest level
by level; only what is left is scored exactly.

Anchors meet all rows in cells: blocks of rows by blocks of anchors, both of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch, find_package_on_workers

# Numbers in a segment, and how many segments merge into one of the level above.
SEGMENT, MERGED = 2, 4
# Components in a block of rows or anchors; a cell holds about 12 bytes for each of both.
BLOCK_NUMBERS = 1 << 19


def segment_summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation (root of the summed squares) of each segment; missing numbers at the end are 0."""
    parts = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SEGMENT))).reshape(len(vectors), -1, SEGMENT)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def merged(means: np.ndarray, deviations: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The summaries of segments made of ``MERGED`` segments of ``width`` numbers each."""
    fill = ((0, 0), (0, -means.shape[1] % MERGED))
    means, deviations = (np.pad(x, fill).reshape(len(x), -1, MERGED) for x in (means, deviations))
    whole = means.mean(axis=2)
    return whole, np.sqrt((deviations ** 2).sum(axis=2) + width * ((means - whole[:, :, None]) ** 2).sum(axis=2))


def _matrix(column: pa.ChunkedArray, columns: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, shorter ones filled up with 0."""
    lengths = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(lengths), columns))
    rows[np.arange(columns) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return rows


class _Block:
    """Rows with their summaries at every level, the coarsest first."""

    def __init__(self, table: pa.Table, columns: int):
        self.ids = table.column("vec_id").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.vectors = _matrix(table.column("vector"), columns)
        width, segments = SEGMENT, -(-columns // SEGMENT)
        self.levels = [(width, _matrix(table.column("means"), segments), _matrix(table.column("deviations"), segments))]
        while self.levels[0][1].shape[1] > MERGED:
            width, means, deviations = self.levels[0]
            self.levels.insert(0, (width * MERGED, *merged(means, deviations, width)))

    def scored(self, other: _Block, anchor: int, rows: np.ndarray,
               needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Of some rows, those that ``needed`` keeps by their least and greatest possible scores, and their scores."""
        for (width, means, deviations), (_, own_means, own_deviations) in zip(self.levels, other.levels):
            middle = means[rows] @ own_means[anchor] * width
            reach = deviations[rows] @ own_deviations[anchor] * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1e-6
            rows = rows[needed(middle - reach, middle + reach)]
        return rows, np.rint(self.vectors[rows] @ other.vectors[anchor]).astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, most: int) -> tuple[list[int], list[int]]:
        """Ids and scores of the highest-scoring rows, ties by id."""
        best = np.lexsort((self.ids[rows], -scores))[:most]
        return self.ids[rows[best]].tolist(), scores[best].tolist()


def _at_least(values: np.ndarray, rank: int) -> float:
    """The ``rank``-th largest value; below all where there are fewer."""
    return np.partition(values, -rank)[-rank] if len(values) >= rank else -np.inf


def prepared(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows fit for mining, with their segments' summaries: vec_id, label, vector, means and deviations.

    Components become whole multiples of ``1 / scale``, rounded down, so scores are exact
    whole numbers (up to 2**53). Rows with a null id, label or vector, or with a null or
    non-finite component, are left out. Rows that share an id count as one, the one with
    the smallest label, then vector.
    """
    find_package_on_workers(vectors.sparkSession)
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                         F.col("embedding").cast("array<double>").alias("v")).filter(
        "vec_id is not null and label is not null and v is not null").filter(~F.exists("v", unfit))
    whole = fit.select("vec_id", "label", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    single = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    numbers = pa.list_(pa.float64())
    types = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", numbers), ("means", numbers), ("deviations", numbers)])

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = pc.list_value_length(lists).to_numpy()
            summaries = segment_summaries(_matrix(lists, int(lengths.max(initial=0))))
            segments = -(-lengths // SEGMENT)
            ends = pa.array(np.concatenate([[0], np.cumsum(segments)]).astype(np.int32))
            some = np.arange(summaries[0].shape[1]) < segments[:, None]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label")), lists.cast(numbers),
                 *(pa.ListArray.from_arrays(ends, pa.array(x[some])) for x in summaries)], schema=types)

    return single.mapInArrow(summarised, "vec_id long, label long, vector array<double>, means array<double>, deviations array<double>")


def in_cells(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int, int],
             searched: Callable[[_Block, _Block, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``searched`` for every block of rows with every block of anchors. Both tables must be saved ones.

    ``sizes``: how many rows and anchors there are, and the components of the longest vector.
    """
    n_rows, n_anchors, columns = sizes
    size = max(1, BLOCK_NUMBERS // max(1, columns))
    row_blocks, anchor_blocks = -(-n_rows // size) or 1, -(-n_anchors // size) or 1
    # A saved table's rows keep their places, so a task that runs again deals them out alike.
    dealt = lambda df, own, blocks, other, others: df.withColumn(own, F.monotonically_increasing_id() % blocks).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)

    def cell(some: pa.Table, asking: pa.Table) -> pa.Table:
        return searched(_Block(some, columns), _Block(asking, columns), asking)

    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(cell, schema)


def _positives(most: int) -> Callable[[_Block, _Block, pa.Table], pa.Table]:
    def searched(rows: _Block, anchors: _Block, asking: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": []}
        for k, (own, label) in enumerate(zip(anchors.ids, anchors.labels)):
            others = np.flatnonzero((rows.labels == label) & (rows.ids != own))
            ids, scores = rows.first(*rows.scored(anchors, k, others, lambda low, high: high >= _at_least(low, most)), most)
            found["anchor_id"] += [own] * len(ids)
            found["positive_id"] += ids
            found["positive_score"] += scores
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in found]))

    return searched


def _negatives(most: int, low_percent: int, high_percent: int) -> Callable[[_Block, _Block, pa.Table], pa.Table]:
    def searched(rows: _Block, anchors: _Block, asking: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        found: dict[str, list] = {name: [] for name in names}
        for k, positives in enumerate(asking.column("positives").to_pylist()):
            # The whole scores that suit each positive.
            ranges = [(-(-low_percent * p["positive_score"] // 100), high_percent * p["positive_score"] // 100) for p in positives]

            def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                keep = np.zeros(len(low), bool)
                for least, greatest in ranges:
                    sure = low[(low >= least) & (high <= greatest)]
                    keep |= (high >= max(least, _at_least(sure, most))) & (low <= greatest)
                return keep

            others, scores = rows.scored(anchors, k, np.flatnonzero(rows.labels != anchors.labels[k]), needed)
            for positive, (least, greatest) in zip(positives, ranges):
                fits = (scores >= least) & (scores <= greatest)
                ids, own_scores = rows.first(others[fits], scores[fits], most)
                for name, values in zip(names, ([anchors.ids[k]] * len(ids), [positive["positive_id"]] * len(ids),
                                                [positive["positive_score"]] * len(ids), ids, own_scores)):
                    found[name] += values
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in names]))

    return searched


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score well below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on
    ``vec_id`` (see ``prepared`` for rows that take no part). Scores are inner products with
    the anchor, higher ones first, ties by smaller id. Positives are the first other rows of
    the anchor's label; negatives the first rows of other labels whose score is between
    ``low_percent`` and ``high_percent`` of the positive's, both included, so a positive with a
    negative score has none. ``rank`` counts the negatives of a positive from 1. Shorter
    vectors count as filled up with 0.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    rows = scratch.save(prepared(vectors, scale), "vectors")
    asking = scratch.save(rows.filter(anchors), "anchors")
    n_rows, columns = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).head()
    sizes = n_rows, asking.count(), columns
    place = lambda keys, score, own: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), own))
    near = in_cells(rows, asking, sizes, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = near.withColumn("place", place(["anchor_id"], "positive_score", "positive_id")).filter(F.col("place") <= positives)
    with_positives = scratch.save(asking.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id"), "positives")
    found = in_cells(rows, with_positives, sizes, _negatives(negatives, low_percent, high_percent),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", place(["anchor_id", "positive_id"], "negative_score", "negative_id")).filter(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
