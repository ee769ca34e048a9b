"""Removal of repeated passages against plain Python, and wherever in a sentence they begin and end."""

import random
import re

import pytest
from pyspark.sql import functions as F

from turncost.llm import repeated_passages


def without_repeats(rows, least_chars=40):
    """The texts by id after every window of three lines that stood earlier has gone."""
    pattern = repeated_passages.line_pattern(repeated_passages.ENDS + repeated_passages.OTHER_ENDS)
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = re.findall(pattern, text or "")
        bare = [x.strip(" \t\r\n") for x in lines]
        gone = set()
        for k in range(len(lines) - 2):
            window = tuple(bare[k:k + 3])
            if sum(map(len, window)) >= least_chars:
                if window in seen:
                    gone |= {k, k + 1, k + 2}
                seen.add(window)
        kept[doc_id] = text if text is None else "".join(x for k, x in enumerate(lines) if k not in gone), len(gone)
    return kept


WORDS = ("river mill boat field water spring bridge old upper stone wind train letter garden cold answer and the of to in a "
         "by some every behind across never often door lamp road captain table").split()


def prose(draw, n, ends=True):
    words = draw.choices(WORDS, k=n)
    return " ".join(w + "." if ends and draw.random() < 0.06 else w for w in words)


def test_results_equal_plain_python(spark):
    draw = random.Random(11)
    shared = [prose(draw, draw.randrange(5, 90)) for _ in range(12)]
    texts = [" ".join(draw.choice([prose(draw, draw.randrange(1, 60)), *draw.sample(shared, 2), "\n\n", "Yes. No. Yes."])
                      for _ in range(draw.randrange(0, 9))) for _ in range(150)]
    texts += [None, "", "\n", "x" * 40_000, "Слово было там а вот другой город. " * 5, "水が高い。橋がない。" * 30, texts[0], texts[1]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, removed_lines int, starts string")
    found = repeated_passages.without_repeats(docs, count="gone")
    assert found.columns == [*docs.columns, "gone"]
    assert {r["doc_id"]: (r["text"], r["gone"]) for r in found.collect()} == without_repeats(rows)
    assert {r["removed_lines"] for r in found.collect()} == {5}
    with pytest.raises(ValueError, match="removed_lines"):
        repeated_passages.without_repeats(docs, count="removed_lines")
    assert repeated_passages.without_repeats(docs.filter("false")).count() == 0
    whole = docs.select("text", F.array_join(repeated_passages.lines(F.col("text")), "").alias("again"))
    assert whole.filter("coalesce(text, '') <> again").count() == 0


def test_passages_from_mid_sentence_to_mid_sentence_go_once(spark):
    draw = random.Random(5)
    passages = [prose(draw, 56, ends=k % 2 == 0) for k in range(40)]
    rows = [(2 * k + later, f"{prose(draw, 30)} {p} {prose(draw, 30)}") for k, p in enumerate(passages) for later in (0, 1)]
    found = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert found[2 * k] == rows[2 * k][1]
        left = len(rows[2 * k + 1][1].split()) - len(found[2 * k + 1].split())
        assert passage not in found[2 * k + 1] and 15 <= left <= 60, k
