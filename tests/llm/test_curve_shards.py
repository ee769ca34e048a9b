"""Shards of even row counts that keep equal texts together."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from turncost.llm import curve_shards


def shards_of(found):
    texts, slots = defaultdict(set), defaultdict(list)
    for r in found:
        texts[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    return texts, slots


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_equal_texts_share_a_shard(spark, shards):
    draw = random.Random(shards)
    rows = [(i, draw.choice(["en", "de", None]), draw.choice("abc") + "/site", f"text {i}") for i in range(900)]
    for group in range(60):  # Made-up copies in different languages and sources.
        rows += [(1000 + len(rows), draw.choice(["en", "fr"]), draw.choice(["a/x", ""]), f"copy {group}") for _ in range(draw.randrange(2, 16))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    texts, slots = shards_of(curve_shards.sharded(docs, shards=shards).collect())
    assert len(slots) == shards and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())


def test_a_group_larger_than_a_shard_is_split_over_few(spark):
    rows = [(i, "en", "s", "same" if i % 3 == 0 else None if i % 3 == 1 and i < 60 else f"own {i}") for i in range(300)]
    rows += [(None, None, None, "same")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    found = curve_shards.sharded(docs, shards=10).collect()
    texts, slots = shards_of(found)
    assert len(found) == 302 and {len(s) for s in slots.values()} == {30, 31}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(map(len, texts.values())).keys() <= {1, len(texts[max(texts, key=lambda t: len(texts[t]))])}
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, curve_shards.sharded(docs, shards=10).collect()), key=str)


def test_written_shards_keep_columns_of_any_name(spark, tmp_path):
    docs = spark.createDataFrame([(i, "en", "s", f"text {i // 2}", 7, 8, 9) for i in range(50)],
                                 "doc_id long, lang string, source string, text string, shard int, slot int, at int")
    column = curve_shards.write_shards(docs, str(tmp_path / "out"), shards=5)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert column == "shard_2" and sorted(back.drop(column).collect()) == sorted(docs.select(back.drop(column).columns).collect())
    assert {r["n"] for r in back.groupBy(column).agg(F.count("*").alias("n")).collect()} == {10}
