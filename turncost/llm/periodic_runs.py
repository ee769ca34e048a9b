"""Periodic runs of words: stretches that repeat the same words over and over.

A run is a stretch of at least ``LEAST_WORDS`` words, and of two periods or more, in which
words one period apart are equal; it has no smaller period and can't be made longer.

Short periods are found by comparing the text with itself at each lag. Longer ones are
found at several scales: the least hashes of word groups in sliding windows (minimizers)
come again one period later inside a run, so pairs of equal minimizers at a distance that
suits the scale are seeds, which grow as far as the words agree. Every run has a seed:

* A window shorter than the period fits into the run's first period, and its minimizer
  is one of the next window one period on. Groups of words that have a short period
  themselves are left out, so few minimizers within two periods are equal.
* Only where a whole period consists of such groups there may be no minimizer. Then two
  runs of the same short period meet within the longer run, and the distances at which
  they agree are seeds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.llm.storage import find_package_on_workers

LEAST_WORDS = 12
# Periods up to this are found by comparing at each lag; a power of two, 32 or more.
SCANNED_LAGS = 32
# Texts are searched together, as many as have this many bytes; a longer text on its own.
TOGETHER_BYTES = 1 << 21

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
_TYPES = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.binary())])
_LEFT_OUT = np.uint32(0xFFFFFFFF)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes in a row."""
    x = first * np.uint32(0x9E3779B1) + second
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x85EBCA77)
    return x ^ (x >> np.uint32(13))


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` values in a row; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(groups: np.ndarray, width: int) -> np.ndarray:
    """Places of the values that are the least of some ``width`` in a row."""
    least = _over_windows(np.minimum, groups, width)
    edge = np.zeros(width - 1, np.uint32)
    return np.flatnonzero((_over_windows(np.maximum, np.concatenate([edge, least, edge]), width) == groups)
                          & (groups != _LEFT_OUT))


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree before the first that don't."""
    done, step = 0, 64
    while done < len(a):
        differs = a[done:done + step] != b[done:done + step]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done += len(differs)
        step *= 4
    return done


def _place_of(part: np.ndarray, whole: np.ndarray) -> int:
    """Where the part first stands in the whole; -1 if nowhere."""
    sought, data, size = part.tobytes(), whole.tobytes(), part.itemsize
    at = data.find(sought)
    while at % size and at >= 0:
        at = data.find(sought, at + 1)
    return at // size


class _Runs:
    """The runs found so far in words that begin and end with a value of their own."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.periods: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        """Keep a longest stretch; one that has several periods keeps the smallest."""
        self.periods[start, end] = min(period, self.periods.get((start, end), period))

    def scan(self, lag: int) -> None:
        """Add the stretches of a period by comparing all words at that lag."""
        breaks = np.flatnonzero(self.words[lag:] != self.words[:-lag])
        for k in np.flatnonzero(np.diff(breaks) > max(LEAST_WORDS, 2 * lag) - lag).tolist():
            self.add(int(breaks[k]) + 1, int(breaks[k + 1]) + lag, lag)

    def grow(self, seeds: np.ndarray) -> None:
        """Add the stretches around seeds, rows of a lag and the place of a word that comes again at it."""
        last, end = 0, 0
        for lag, place in sorted(map(tuple, seeds.tolist())):
            if lag == last and place + lag < end:
                continue
            later = self.words[lag:]
            after = _equal_length(self.words[place:len(later)], later[place:])
            before = _equal_length(self.words[:place][::-1], later[:place][::-1]) if after else 0
            last, end = lag, place + after + lag
            if after + before >= lag:
                self.add(place - before, end, lag)

    def short(self, period: int, length: int, begin: int) -> list[tuple[int, int, int]]:
        """Period, start and end of runs with at most that period and at least that length, in order."""
        return sorted((p, a, b) for (a, b), p in self.periods.items() if p <= period and b - a >= length and a >= begin)

    def meetings(self, runs: list[tuple[int, int, int]], low: int, high: int) -> Iterator[tuple[int, int]]:
        """Seeds with a lag above ``low``, up to ``high``, where two runs of one period touch or overlap."""
        for (period, a, b), (other, c, d) in zip(runs, runs[1:]):
            if period != other or c > b:
                continue
            same = _place_of(self.words[b:b + period], self.words[b - 2 * period + 1:b])
            if same >= 0:
                lag = 2 * period - 1 - same
                lag += max(0, -(-(low + 1 - lag) // period)) * period
                yield from ((q, b - q) for q in range(lag, min(high, b - a, d - c) + 1, period))


def periodic_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of every run of each text, given as numbers of its words, by start."""
    order = sorted(range(len(texts)), key=lambda k: len(texts[k]))
    marks = np.uint32(_LEFT_OUT) - np.arange(len(texts) + 1, dtype=np.uint32)  # No word has these numbers.
    parts = [marks[:1]]
    for mark, k in enumerate(order, 1):
        parts += [texts[k], marks[mark:mark + 1]]
    words = np.concatenate(parts)
    sizes = np.array([len(texts[k]) for k in order], dtype=np.int64)
    starts = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])
    found = _Runs(words)
    for lag in range(1, min(SCANNED_LAGS, len(words) - 1) + 1):
        found.scan(lag)

    hashes, width, begin, low = words, 1, 0, SCANNED_LAGS
    while len(sizes) and sizes[-1] > 2 * low:
        # Texts too short for the scale stand before the others.
        skip = int(starts[np.searchsorted(sizes, 2 * low, side="right")]) - begin
        hashes, begin = hashes[skip:], begin + skip
        while width < low // 2:
            hashes, width = _joined(hashes[:-width], hashes[width:]), width * 2
        groups = hashes >> np.uint32(1)
        short = found.short(width // 2, width, begin)
        for _, a, b in short:
            groups[a - begin:b - begin - width + 1] = _LEFT_OUT
        places = _minimizers(groups, width)
        keys = groups[places]
        by_key = np.argsort(keys, kind="stable")
        places, keys = places[by_key] + begin, keys[by_key]
        seeds = [np.array(list(found.meetings(short, low, 2 * low)), dtype=np.int64).reshape(-1, 2)]
        for step in range(1, len(places)):
            lags = places[step:] - places[:-step]
            near = (keys[step:] == keys[:-step]) & (lags <= 2 * low)
            if not near.any():
                break
            near &= lags > low
            seeds.append(np.stack([lags[near], places[:-step][near]], axis=1))
        found.grow(np.concatenate(seeds))
        low *= 2

    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (a, b), period in sorted(found.periods.items()):
        k = int(np.searchsorted(starts, a, side="right")) - 1
        runs[order[k]].append((a - int(starts[k]), b - a, period))
    return runs


def _searched(ids: list[int | None], texts: list[bytes | None]) -> pa.RecordBatch:
    """The runs of some texts, and the texts without what repeats in them."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [(text or b"").split() for text in texts]
    runs = periodic_runs([np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)) for words in split])
    collapsed = []
    for words, own in zip(split, runs):
        if own:
            stays = np.ones(len(words), bool)
            for start, length, period in own:
                stays[start + period:start + length] = False
            words = compress(words, stays.tolist())
        collapsed.append(b" ".join(words))
    rows = [[{"start": a, "length": n, "period": p} for a, n, p in own] for own in runs]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
        (ids, list(map(len, split)), rows, collapsed), _TYPES.types)], schema=_TYPES)


def with_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with one period left of each.

    Words are separated by space, tab and line ends. Returns ``doc_id``, ``n_words``,
    ``runs`` (the number of the first word, words and period of each, by start) and
    ``collapsed``: the words joined by one space, without those that a run contains after
    its first period. Null and empty texts have no words, no runs and an empty text. Every
    row counts, also one that repeats another; other columns are ignored.
    """
    find_package_on_workers(docs.sparkSession)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // TOGETHER_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                yield _searched(ids[a:b].to_pylist(), texts[a:b].to_pylist())

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(searched, SCHEMA)
    return rows.selectExpr("doc_id", "n_words", "runs", "cast(collapsed as string) collapsed")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest run, the first and shortest-period one of several, and digests to compare results by.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("longest.length * 1000 div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words")
