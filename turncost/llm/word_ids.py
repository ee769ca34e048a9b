"""Token ids by a tokenizer file that drops white space and ignores the case of A-Z.

Such a tokenizer treats every word on its own, and marks at a word's end apart from it, so
each distinct word and row of marks of a batch is encoded once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WORDS_AT_ONCE, WORDS_IN_ROW = 20_000, 500
PLAIN_WORD = r"^[a-zß-öø-ÿ]+$"
# A word that ends in a letter or digit, followed by ASCII marks.
MARKED_WORD = r"^(?P<word>.*[0-9a-zÀ-ÖØ-öø-ÿ])(?P<marks>[!-/:-@\[-`{-~]+)$"

_known: dict[int, object] = {}


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, a few megabytes, from any store that Spark or the machine reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0]).decode()


def tokenizer_of(text: str):
    """The worker's tokenizer for the text of a tokenizer file; names of special tokens are ordinary text to it."""
    from tokenizers import Tokenizer

    key = hash(text)
    if key not in _known:
        _known.clear()
        _known[key] = Tokenizer.from_str(text)
        _known[key].encode_special_tokens = True
    return _known[key]


@lru_cache(maxsize=1)
def _word_ends(tokenizer) -> np.ndarray:
    """For each token id, whether a word ends with it."""
    suffix = tokenizer.model.end_of_word_suffix
    if not suffix:
        raise ValueError("the tokenizer doesn't mark the ends of words")
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
    return ends


def _encoded_words(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all the words, and where each word's begin and how many it has.

    Words of plain letters are encoded in rows, as only their last tokens have the mark of a
    word's end; that takes half the time.
    """
    plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
    rows, others = np.flatnonzero(plain), np.flatnonzero(~plain)
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def encode(texts: list[str]) -> list[int]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found))))
        return list(map(len, found))

    last = _word_ends(tokenizer)
    for start in range(0, len(rows), WORDS_AT_ONCE):
        some = words.take(pa.array(rows[start:start + WORDS_AT_ONCE])).to_pylist()
        encode([" ".join(some[k:k + WORDS_IN_ROW]) for k in range(0, len(some), WORDS_IN_ROW)])
        counts.append(np.diff(np.flatnonzero(last[ids[-1]]), prepend=-1))
    for start in range(0, len(others), WORDS_AT_ONCE):
        counts.append(np.array(encode(words.take(pa.array(others[start:start + WORDS_AT_ONCE])).to_pylist())))
    order, sizes = np.concatenate([rows, others]), np.concatenate(counts)
    starts, lengths = np.zeros((2, len(words)), np.int64)
    starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
    return np.concatenate(ids), starts, lengths


def encoded(tokenizer, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids one after another, and how many each has; none for null but the end id, where one is given."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    cut = pc.extract_regex(words.dictionary, MARKED_WORD)
    heads = pc.if_else(pc.is_null(cut), words.dictionary, pc.struct_field(cut, "word"))
    pieces = pa.concat_arrays([heads, pc.fill_null(pc.struct_field(cut, "marks"), "")]).dictionary_encode()
    known, starts, counts = _encoded_words(tokenizer, pieces.dictionary)
    # Each word is two pieces, of which the second may be empty; the end id is a piece of its own.
    unit = pieces.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].reshape(-1)
    ends = 2 * np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
    if end_id is not None:
        starts, counts = np.append(starts, len(known)), np.append(counts, 1)
        known = np.append(known, np.uint32(end_id))
        unit = np.insert(unit, ends, len(counts) - 1)
        ends += np.arange(1, len(ends) + 1)
    lengths = counts[unit]
    after = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    place = np.repeat((starts[unit] - after[:-1]).astype(np.int32), lengths)
    place += np.arange(len(place), dtype=np.int32)
    return known[place], np.diff(after[np.concatenate([[0], ends])])
