"""Periodic runs of words against comparing every text with itself at every lag."""

import hashlib
import random
from itertools import accumulate

import numpy as np
import pytest

from turncost.llm import periodic_runs


def runs_at_all_lags(words):
    """Start, length and period of every run, by the definition."""
    _, x = np.unique(np.array(words, dtype=object), return_inverse=True)
    ends = {}
    for period in range(1, len(words) // 2 + 1):
        differs = [-1, *np.flatnonzero(x[period:] != x[:-period]).tolist(), len(x) - period]
        for a, b in zip(differs, differs[1:]):
            if b - a - 1 + period >= max(12, 2 * period):
                ends.setdefault((a + 1, b + period), period)
    return [(a, b - a, p) for (a, b), p in sorted(ends.items())]


def made_words(draw):
    """Random words from few or many; repeated parts, parts that repeat within themselves, or regular sequences."""
    few = draw.choice([1, 2, 3, 50])
    part = [draw.randrange(few) for _ in range(draw.randrange(1, 150))]
    other = ([0, 1, 2][:draw.randrange(1, 4)] * 70)[:draw.randrange(1, 200)]
    again = ([0, 1, 2][:draw.randrange(1, 4)] * 70)[:draw.randrange(1, 200)]
    fibonacci = list(accumulate(range(12), lambda s, _: (s[1], s[1] + s[0]), initial=([0], [0, 1])))[-1][0]
    return draw.choice([
        [], part, (part * 6)[:draw.randrange(6 * len(part))], part + other * 2 + part + other,
        other + again + other + again + other[:draw.randrange(len(other))], (other + again) * 2,
        fibonacci[:draw.randrange(400)], [k.bit_count() % 2 for k in range(draw.randrange(400))]])


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_at_all_lags(seed):
    draw = random.Random(seed)
    for _ in range(12):
        texts = [made_words(draw) for _ in range(draw.randrange(1, 6))]
        found = periodic_runs.periodic_runs([np.array(t, np.uint32) for t in texts])
        assert found == [runs_at_all_lags(t) for t in texts]


def test_a_long_text_of_two_periods_is_one_run():
    half = random.Random(3).choices(range(1000), k=70_000)
    assert periodic_runs.periodic_runs([np.array(half * 2 + [5000], np.uint32)]) == [[(0, 140_000, 70_000)]]


def test_documents_of_all_kinds(spark):
    # Made-up texts, some empty or missing, one row given twice, and columns named like results.
    texts = [None, "", " \n\t", "one", "la " * 11, "la " * 12, "so\tla x " * 9, "é 漢 😀 " * 40 + "end",
             "a b c d " * 5 + "then " + "a b c d " * 5, "word " * 30_000]
    rows = [(k, t, "x", 7) for k, t in enumerate(texts)] + [(5, texts[5], "x", 7), (None, "ho " * 20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    found = periodic_runs.with_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = ("ho " * 20 if row["doc_id"] is None else texts[row["doc_id"]] or "").encode().split()
        expected = [(0, 30_000, 1)] if row["doc_id"] == 9 else runs_at_all_lags(words)
        assert [tuple(r) for r in row["runs"]] == expected and row["n_words"] == len(words)
        dropped = {i for a, n, p in expected for i in range(a + p, a + n)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    longest = {r["doc_id"]: r for r in periodic_runs.longest_runs(docs).collect()}
    assert tuple(longest[8])[1:6] == (2, 0, 20, 4, 5000)  # The first of two equally long ones.
    assert longest[8]["runs_sha256"] == hashlib.sha256(b"0,20,4\n21,20,4\n").hexdigest()
    assert tuple(longest[0])[1:6] == (0, None, None, None, None)
    assert longest[0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.longest_runs(docs.filter("false")).count() == 0
