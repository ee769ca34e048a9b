"""Near-duplicate documents by b-bit MinHash.

Each text becomes its set of word shingles, and the set 128 minima of hash functions.
Bands of four minima put similar sets into common buckets. The minima's low bits, packed
into planes of 64-bit words, give an estimate of a pair's similarity by bit counts; pairs
that it doesn't rule out are confirmed on the full sets.

No bucket is expanded into all its pairs. Documents with equal sets count once, and each
is compared with the smallest and the largest document of its buckets. Where a bucket still
holds several components after that, their documents are compared if they share one of
their rarest shingles, as linked sets must, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turncost.llm.components import components
from turncost.llm.storage import Scratch, find_package_on_workers

# 32 bands of 4: two sets of similarity 0.8 share no bucket once in 20 million pairs.
MINIMA, BAND = 128, 4
LOW_BITS = 4
# The estimate's standard deviation is below 0.04 at similarity 0.8; five of them may be missing.
MARGIN = 0.2
KNOWN_WORDS = 300_000

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scattered(x: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words, A-Z lower-cased.

    A shorter text is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    sums = np.full(count, width, np.uint64)
    for k in range(width):
        sums += hashed[k:k + count] * _PLACES[k]
    return np.unique(_scattered(sums))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, start:start + 1024]).min(axis=1), out=least)
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """A bucket number for each band of minima."""
    rows = least.reshape(-1, BAND) * _PLACES[:BAND]
    return _scattered(rows.sum(axis=1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64)).view(np.int64)


def planes(least: np.ndarray) -> np.ndarray:
    """The minima's low bits: for each bit, the 64-bit words that hold it for all minima."""
    low = _scattered(least)
    bits = [np.packbits((low >> np.uint64(b) & np.uint64(1)).astype(np.uint8)) for b in range(LOW_BITS)]
    return np.concatenate(bits).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their planes, less the share of low bits that agree by chance."""
    words = MINIMA // 64
    differ = F.lit(0)
    for word in range(words):
        any_bit = F.lit(0).cast("long")
        for bit in range(LOW_BITS):
            any_bit = any_bit.bitwiseOR(a[bit * words + word].bitwiseXOR(b[bit * words + word]))
        differ = differ + F.bit_count(any_bit)
    chance = 2.0 ** -LOW_BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, its buckets and planes; the last three null for empty sets."""
    find_package_on_workers(docs.sparkSession)
    types = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                       ("bands", pa.list_(pa.int64())), ("planes", pa.list_(pa.int64()))])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = shingle_set(text.as_py(), width)
                row = {"doc_id": doc_id, "n_shingles": len(found)}
                if len(found):
                    least = minima(found)
                    row |= {"digest": xxh3_128_digest(found.tobytes()), "bands": bands(least), "planes": planes(least)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=types)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, bands array<long>, planes array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """node (the doc_id) and the full shingle set."""
    find_package_on_workers(docs.sparkSession)
    types = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle_set(t.as_py(), width).view(np.int64) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, types.field(1).type)],
                                                 schema=types)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "node long, shingles array<long>")


def _across(members: DataFrame, full: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of the ``members`` (node, component) among which all links between components are.

    Two linked sets have at least s / (1 + s) of the sum of their sizes in common: s of the larger
    one, 2 s / (1 + s) of the smaller. So if each set's shingles are ordered alike, rare ones
    first, they share one within the first of each that may be missing, plus one. Shingles
    found in one component only come before all others and can't be shared, which leaves most
    near copies that are no links nothing to be compared by.
    """
    percent = round(similarity * 100)
    shingles = scratch.save(members.distinct().join(full, "node").select(
        "node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "shingles")
    common = scratch.save(shingles.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("uses"))
        .filter("least < most").select("shingle", "uses"), "common")
    shared = shingles.join(common, "shingle").withColumns({
        "shared": F.count(F.lit(1)).over(Window.partitionBy("node")),
        "rank": F.row_number().over(Window.partitionBy("node").orderBy("uses", "shingle"))})
    first = scratch.save(shared.filter(f"(shared - rank + 1) * 100 >= n * {percent}").drop("uses"), "first")
    scratch.forget(shingles)
    smaller = first.filter(f"(shared - rank + 1) * {100 + percent} >= 2 * n * {percent}")
    larger = first.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "shared", "rank")))
    # What two sets can still have in common from their first common shingle on bounds it all.
    return smaller.join(larger, "shingle").filter(
        f"(n < n_b OR n = n_b AND node < node_b) AND component <> component_b AND n * 100 >= n_b * {percent} AND "
        f"(least(shared - rank, shared_b - rank_b) + 1) * {100 + percent} >= (n + n_b) * {percent}").select(
            F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b"))


def near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their shingle sets' intersection is at least ``similarity`` of
    their union; component_id is the smallest doc_id reachable and the document with that id
    is kept. Null, empty and blank texts are linked with nothing. Rows repeated with one
    doc_id share its fate; rows without a doc_id are linked with nothing and kept.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    signed = scratch.save(signatures(docs, width), "signatures")
    sets = signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    leads = scratch.save(sets.groupBy("digest").agg(F.min("doc_id").alias("node")), "leads")
    nodes = scratch.save(sets.join(leads, (sets["digest"] == leads["digest"]) & (sets["doc_id"] == leads["node"]))
                         .select("node", "bands", "planes"), "nodes")
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = scratch.save(placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                          .filter("low < high"), "shared")
    members = scratch.save(placed.join(shared, "bucket"), "members")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    full = scratch.save(shingle_sets(texts.join(
        members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), width), "sets")
    sketches = nodes.select("node", "planes")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are linked: not ruled out by their sketches, and similar as full sets."""
        side = lambda table, end, value: table.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}"))
        likely = scratch.save(pairs.distinct().join(side(sketches, "a", "planes"), "a")
                              .join(side(sketches, "b", "planes"), "b")
                              .filter(estimated_similarity(F.col("planes_a"), F.col("planes_b")) >= similarity - MARGIN)
                              .select("a", "b"), "likely")
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - both
        return scratch.save(likely.join(side(full, "a", "shingles"), "a").join(side(full, "b", "shingles"), "b")
                            .filter(both * 100 >= union * round(similarity * 100)).select("a", "b"), "confirmed")

    ends = members.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    first = confirmed(ends.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    found = components(first, scratch)
    # Buckets that still hold several components may hide links between them.
    labelled = scratch.save(members.join(found, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")), "labelled")
    mixed = scratch.save(labelled.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most").select("bucket"),
        "mixed")
    unsettled = labelled.join(mixed, "bucket", "left_semi").select("node", "component")
    second = confirmed(_across(unsettled, full, similarity, scratch))
    labels = scratch.save(components(first.unionAll(second), scratch), "labels") if not second.isEmpty() else found
    groups = leads.join(labels, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    groups = scratch.save(groups, "groups")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    dropped = near_copies(docs, **options).filter("NOT kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    return rows.join(dropped, F.col("key") == F.col("id"), "left_anti").select("row.*")
