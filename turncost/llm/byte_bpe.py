"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern; each piece's UTF-8 bytes are mapped to printable
characters and merged by the ``tokenizers`` library. Words repeat a lot, so a batch's
texts are cut at single spaces and each distinct word is encoded once; a worker keeps the
ids of words it has seen, up to a bound. Decoding maps the tokens' characters back to bytes.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from turncost.llm.storage import find_package_on_workers

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters encoded together, and words and word lengths kept: they bound a worker's memory.
BATCH_CHARACTERS = 16_000_000
KNOWN_WORDS = 300_000
LONGEST_KNOWN = 64
# White space beside a space or at an end: there the split pattern looks beyond single words.
_SPACE = r"[\t-\r \x{85}\pZ]"
_GAP = f" {_SPACE}|{_SPACE}(?: |$)"

_coders: dict[int, "Coder"] = {}


def byte_characters() -> list[str]:
    """For each byte a printable character: itself if printable in Latin-1, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Coder:
    """Encodes and decodes by the ranks of a vocabulary: lines of a base64 token and its id."""

    def __init__(self, ranks: bytes):
        from tokenizers import models

        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        chars = byte_characters()
        self._chars = dict(enumerate(chars))
        written = {token: "".join(map(chars.__getitem__, token)) for token in ids}
        # Any two neighbours merge whose bytes together are a token, lower ids first.
        merges = [(written[token[:i]], written[token[i:]]) for token in sorted(ids, key=ids.get)
                  for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids]
        self._model = models.BPE(vocab={written[t]: i for t, i in ids.items()}, merges=merges)
        self._split = regex.compile(PATTERN).findall
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        to_byte = {c: b for b, c in enumerate(chars)}
        tokens = [b""] * (max(ids.values(), default=-1) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(to_byte[c] for c in written[token])
        self._tokens = pa.array(tokens, pa.binary())

    @staticmethod
    def _keep(known: dict[str, tuple[int, ...]], text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(text) <= LONGEST_KNOWN:
            if len(known) >= KNOWN_WORDS:
                known.clear()
            known[text] = ids
        return ids

    def _merged(self, piece: str) -> tuple[int, ...]:
        written = piece.encode("utf-8").decode("latin-1").translate(self._chars)
        return tuple([t.id for t in self._model.tokenize(written)])

    def _piece(self, piece: str) -> tuple[int, ...]:
        return self._pieces.get(piece) or self._keep(self._pieces, piece, self._merged(piece))

    def _cut(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._piece, self._split(text))))

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a space and a word. Letters are one piece, and so is a last mark after them."""
        known = self._words.get(word)
        if known:
            return known
        if word.isalpha():
            return self._keep(self._words, word, self._merged(" " + word))
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self._word(word[:-1]) + self._piece(word[-1])
        return self._cut(" " + word)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; none for null.

        A single space between words always begins a piece, so words stand alone. A text
        with other gaps is encoded as one word.
        """
        texts = pc.fill_null(texts, "")
        gaps = pc.match_substring_regex(texts, _GAP)
        cut = pc.split_pattern(pc.if_else(gaps, "", texts), " ")
        starts = cut.offsets.to_numpy()
        words = cut.values.dictionary_encode()
        unit = words.indices.to_numpy().astype(np.int64)
        # A text's first word has no space before it.
        unit[starts[:-1]] = len(words.dictionary) + np.arange(len(texts))
        found = [*map(self._word, words.dictionary.to_pylist()),
                 *map(self._cut, pc.if_else(gaps, texts, pc.list_element(cut, 0)).to_pylist())]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        lengths = counts[unit]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(counts) - counts)[unit] - ends[:-1]
        return pa.ListArray.from_arrays(pa.array(ends[starts].astype(np.int32)),
                                        pa.array(ids[np.arange(ends[-1]) + np.repeat(shift, lengths)]))

    def _token_ends(self, rows: pa.Array) -> tuple[pa.Buffer | None, np.ndarray, np.ndarray]:
        """The rows' bytes one after another, where each token begins in them, and each row's first token."""
        tokens = self._tokens.take(rows.flatten())
        counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        begins = np.frombuffer(tokens.buffers()[1], dtype=np.int32)[:len(tokens) + 1] if len(tokens) else np.zeros(1, np.int32)
        return tokens.buffers()[2], begins, np.concatenate([[0], np.cumsum(counts)])

    def decode(self, rows: pa.Array) -> pa.Array:
        """The bytes of each row of ids; none for null."""
        data, begins, first = self._token_ends(rows)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(begins[first]), data or pa.py_buffer(b"")])

    def offsets(self, rows: pa.Array) -> pa.Array:
        """Each token's characters in its text, end exclusive; parts of one character all point to it."""
        data, at, first = self._token_ends(rows)
        character = np.cumsum((np.frombuffer(data or b"", dtype=np.uint8)[:at[-1]] & 0xC0) != 0x80) - 1
        begins, ends = character[at[:-1]], character[at[1:] - 1] + 1
        counts = np.diff(first)
        text_begins = np.repeat(begins[np.minimum(first[:-1], max(len(begins) - 1, 0))] if len(begins)
                                else np.zeros(len(counts), np.int64), counts)
        places = pa.StructArray.from_arrays([pa.array((begins - text_begins).astype(np.int32)),
                                             pa.array((ends - text_begins).astype(np.int32))], ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), places)


def text_of(parts: list[bytes]) -> list[str]:
    """Decoded parts as text, a character split between parts going to the part that ends it."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return [decoder.decode(part, final=k == len(parts) - 1) for k, part in enumerate(parts)]


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The vocabulary file, about a megabyte, from any store that Spark or the machine reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


# Tasks reach what follows by name, so a worker keeps its coder from one task to the next.


def coder_of(ranks: bytes) -> Coder:
    """The worker's coder for a vocabulary."""
    key = hash(ranks)
    if key not in _coders:
        _coders.clear()
        _coders[key] = Coder(ranks)
    return _coders[key]


def parts_of(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about BATCH_CHARACTERS; a longer text is a run of its own."""
    run = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy().astype(np.int64)) // BATCH_CHARACTERS
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]))


def encoded(texts: pa.Array, ranks: bytes) -> pa.Array:
    """Token ids of each text."""
    encode = coder_of(ranks).encode
    collects = gc.isenabled()
    gc.disable()  # Nothing here refers to itself, and the known words are costly to go through.
    try:
        return pa.concat_arrays([encode(part) for part in parts_of(texts)])
    finally:
        if collects:
            gc.enable()


def decoded(rows: pa.Array, ranks: bytes) -> pa.Array:
    """The bytes of each row of token ids."""
    return coder_of(ranks).decode(rows)


def placed(rows: pa.Array, ranks: bytes) -> pa.Array:
    """Character offsets of each row of token ids."""
    return coder_of(ranks).offsets(rows)


class ByteBpe:
    """Column functions for one vocabulary; its file's bytes travel with the tasks as a broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        find_package_on_workers(spark)
        self._ranks = spark.sparkContext.broadcast(read_ranks(spark, path))

    def encode(self, text: Column) -> Column:
        """Token ids of a text; none for null and empty texts."""
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoded(texts, ranks.value)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; none for null."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            return decoded(rows, ranks.value)

        return decode(ids)

    def offsets(self, ids: Column) -> Column:
        """Character offsets of each token in the text that was encoded."""
        ranks = self._ranks

        @F.arrow_udf("array<struct<start: int, end: int>>")
        def offsets(rows: pa.Array) -> pa.Array:
            return placed(rows, ranks.value)

        return offsets(ids)
