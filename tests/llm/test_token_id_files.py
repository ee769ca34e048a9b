"""Files of token ids: exact round trips, and ids equal to those of whole texts."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from turncost.llm import id_planes, word_ids


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return word_ids.tokenizer_of(word_ids.read_tokenizer(spark, path))


@pytest.mark.parametrize("kind", id_planes.KINDS)
def test_files_give_back_any_stretch(kind):
    draw = np.random.default_rng(4)
    ids = draw.integers(0, 1 << draw.integers(1, 33, 1000), dtype=np.uint64).astype(np.uint32)
    counts = np.array([0, 1, 0, 250, 7, 0, 742, 0])
    doc_ids = np.array([id_planes.NO_DOC_ID, -5, -5, 0, 3, 1 << 40, (1 << 63) - 1, (1 << 63) - 1])
    file = io.BytesIO()
    writer = id_planes.IdWriter(file, kind, block_ids=64)
    for a, b in ((0, 3), (3, 3), (3, 8)):
        done = counts[:a].sum()
        writer.add(doc_ids[a:b], counts[a:b], ids[done:done + counts[a:b].sum()])
    assert writer.close() == (8, 1000)
    reader = id_planes.IdFile(file)
    assert (reader.doc_ids == doc_ids).all() and (np.diff(reader.ends, prepend=0) == counts).all()
    for start, stop in [(0, 1000), (0, 0), (63, 65), (64, 128), (990, 2000), (1000, 1001), *draw.integers(0, 1001, (50, 2))]:
        assert (reader.ids(int(start), int(stop)) == ids[start:max(start, stop)]).all()
    damaged = bytearray(file.getvalue())
    damaged[40] ^= 1
    with pytest.raises(ValueError, match="planes at byte"):
        id_planes.IdFile(io.BytesIO(damaged)).ids(0, 1000)
    with pytest.raises(ValueError, match="index"):
        id_planes.IdFile(io.BytesIO(file.getvalue()[:-3]))
    empty = io.BytesIO()
    assert id_planes.IdWriter(empty, kind).close() == (0, 0) and len(id_planes.IdFile(empty)) == 0


def test_words_encoded_alone_equal_whole_texts(tokenizer):
    draw = random.Random(8)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\x0b", " ", " ", "É", "́", "Σ", "ΑΣ", "İ", "ß", "漢字", "😀",
             "'s", "'LL", "12", "½", ",", "...", "<|endoftext|>", "</w>", "\x00", "\x1c", "\u0085", "ﬁ", "가", "ᄀ", "ᅡ"]
    texts = ["".join(draw.choices(draw.sample(parts, 5), k=draw.randrange(25))) for _ in range(4000)] + ["", "x" * 50_000]
    ids, counts = word_ids.encoded(tokenizer, pa.array([*texts, None]), end_id=1)
    ends = np.cumsum(counts)
    for text, a, b in zip([*texts, ""], ends - counts, ends):
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[a:b].tolist() == [*whole, 1], text
    ids, counts = word_ids.encoded(tokenizer, pa.array([None, "", "two words"]))
    assert counts.tolist() == [0, 0, 2] and len(ids) == 2
    assert [len(x) for x in word_ids.encoded(tokenizer, pa.array([], pa.string()), 1)] == [0, 0]


def test_documents_come_back_in_order(spark, path, tokenizer):
    # Made-up texts, some missing, ids that repeat or are missing, and columns named like results.
    rows = [(k * 7919 % 501 - 40, None if k % 50 == 0 else f"Text {k} says <|endoftext|> " * (k % 9), k, k) for k in range(500)]
    rows += [(None, "no id", 0, 0), (3, "twice", 0, 0), (3, "twice", 0, 0), (3, None, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, ids long").repartition(5)
    found = id_planes.archived_ids(docs, path, end_id=1).orderBy("start").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    at = 0
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(found, expected):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, at, len(ids), ids.tobytes())
        at += len(ids)
    one = docs.filter("start = 499")
    crc = id_planes.archived_ids(one, path, kind="bits").select(F.crc32("ids")).head()[0]
    assert crc == zlib.crc32(bytes(next(r["ids"] for r in found if r["doc_id"] == 499 * 7919 % 501 - 40)))
    assert id_planes.archived_ids(docs.filter("false"), path).count() == 0
