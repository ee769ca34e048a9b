"""Files of token ids in byte or bit planes, for training jobs that read stretches of a corpus by position.

A file holds the ids of many documents, one after another, in blocks of ``BLOCK_IDS``. Each
block is transposed: plane k has byte (or bit) k of all its ids, and is compressed with
Zstandard on its own, so the high planes of a small vocabulary take almost no room. The
layout, numbers little-endian:

    "IDPLANE1"  blocks  documents  index  length of the index (8 bytes)  "IDPLANE1"

``documents`` has two planed arrays of 64-bit numbers: the documents' ids and how many
token ids each has. ``index`` is JSON: the kind of planes, the ids in all, where every
block begins, how long its planes are, and a checksum of its ids. A stretch of ids is read
by decompressing only the blocks that it touches.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch, file_system, find_package_on_workers
from turncost.llm.word_ids import encoded, read_tokenizer, tokenizer_of

MARK = b"IDPLANE1"
BLOCK_IDS = 1 << 16
READ_IDS = 1 << 20
NO_DOC_ID = np.iinfo(np.int64).min
KINDS = ("bytes", "bits")


def to_planes(values: np.ndarray, kind: str = "bytes") -> list[bytes]:
    """A number array's planes, the lowest byte or bit first, each compressed."""
    planes = values.astype(values.dtype.newbyteorder("<")).view(np.uint8).reshape(len(values), values.itemsize).T
    if kind == "bits":
        planes = [np.packbits(plane >> bit & 1) for plane in planes for bit in range(8)]
    press = zstandard.ZstdCompressor(level=3)
    return [press.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], count: int, kind: str = "bytes") -> np.ndarray:
    """The unsigned numbers, ``count`` of them, that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes]
    if kind == "bits":
        bits = [np.unpackbits(row, count=count) for row in rows]
        rows = [sum(bit << k for k, bit in enumerate(bits[at:at + 8])) for at in range(0, len(bits), 8)]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view(f"<u{len(rows)}").reshape(count)


class IdWriter:
    """Writes one file, given the documents in order; holds a block of ids and two numbers for each document."""

    def __init__(self, file, kind: str = "bytes", block_ids: int = BLOCK_IDS):
        if kind not in KINDS:
            raise ValueError(f"planes of {kind}: not one of {KINDS}")
        self._file, self._kind, self._block_ids = file, kind, block_ids
        self._at, self._rest = len(MARK), np.zeros(0, np.uint32)
        self._blocks: list[dict] = []
        self._documents: list[tuple[np.ndarray, np.ndarray]] = []
        file.write(MARK)

    def _write(self, values: np.ndarray) -> dict:
        planes = to_planes(values, self._kind)
        entry = {"at": self._at, "planes": list(map(len, planes)), "count": len(values), "crc32": zlib.crc32(values.tobytes())}
        self._file.write(b"".join(planes))
        self._at += sum(entry["planes"])
        return entry

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their 64-bit ids, how many token ids each has, and those ids, one after another."""
        self._documents.append((doc_ids.astype(np.int64), counts.astype(np.int64)))
        ids = np.concatenate([self._rest, ids.astype(np.uint32)])
        whole = len(ids) - len(ids) % self._block_ids
        self._blocks += [self._write(ids[a:a + self._block_ids]) for a in range(0, whole, self._block_ids)]
        self._rest = ids[whole:]

    def close(self) -> tuple[int, int]:
        """Finish the file, leaving it open; how many documents and token ids it has."""
        if len(self._rest):
            self._blocks.append(self._write(self._rest))
        doc_ids, counts = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (
            [d for d, _ in self._documents], [c for _, c in self._documents]))
        index = json.dumps({"planes": self._kind, "block_ids": self._block_ids, "ids": int(counts.sum()),
                            "doc_ids": self._write(doc_ids), "counts": self._write(counts), "blocks": self._blocks}).encode()
        self._file.write(index + len(index).to_bytes(8, "little") + MARK)
        return len(doc_ids), int(counts.sum())


class IdFile:
    """Reads a file that can seek; raises ValueError where it is damaged."""

    def __init__(self, file):
        self._file = file
        size = file.seek(0, 2)
        file.seek(max(0, size - len(MARK) - 8))
        tail = file.read(len(MARK) + 8)
        length = int.from_bytes(tail[:8], "little")
        if tail[8:] != MARK or length > size - len(tail) - len(MARK):
            raise ValueError("the file doesn't end with an index of token ids")
        file.seek(size - len(tail) - length)
        self.index = json.loads(file.read(length))
        self.doc_ids = self._numbers(self.index["doc_ids"]).view(np.int64)
        self.ends = np.cumsum(self._numbers(self.index["counts"]).view(np.int64))
        self._last = -1, np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return self.index["ids"]

    def _numbers(self, entry: dict) -> np.ndarray:
        self._file.seek(entry["at"])
        data, planes = self._file.read(sum(entry["planes"])), []
        for size in entry["planes"]:
            planes.append(data[:size])
            data = data[size:]
        try:
            values = from_planes(planes, entry["count"], self.index["planes"])
        except (ValueError, zstandard.ZstdError) as error:
            raise ValueError(f"the planes at byte {entry['at']} are damaged") from error
        if zlib.crc32(values.tobytes()) != entry["crc32"]:
            raise ValueError(f"the planes at byte {entry['at']} don't match their checksum")
        return values

    def _block(self, number: int) -> np.ndarray:
        if self._last[0] != number:
            self._last = number, self._numbers(self.index["blocks"][number])
        return self._last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids from position ``start`` up to ``stop`` of the file."""
        size = self.index["block_ids"]
        start, stop = max(0, start), min(stop, len(self))
        blocks = range(start // size, -(-stop // size)) if stop > start else ()
        return np.concatenate([np.zeros(0, np.uint32), *(
            self._block(k)[max(0, start - k * size):stop - k * size] for k in blocks)])

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of documents of about ``READ_IDS`` ids: their ids, where each begins and the last ends, and token ids."""
        first, bounds = 0, np.concatenate([[0], self.ends])
        while first < len(self.doc_ids):
            last = max(first + 1, int(np.searchsorted(self.ends, bounds[first] + READ_IDS)))
            last = min(last, len(self.doc_ids))
            yield self.doc_ids[first:last], bounds[first:last + 1], self.ids(int(bounds[first]), int(bounds[last]))
            first = last


def write_documents(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, kind: str = "bytes") -> DataFrame:
    """Encode all documents and write them to files below ``folder``, in ascending order of ``doc_id``.

    Returns a row for each file: ``part``, its place among them, ``uri``, ``documents`` and
    ``ids``. Each document ends with ``end_id``, the only id of null and empty texts. A null
    ``doc_id`` comes first; rows that share one are ordered by text. A task that runs twice
    writes two files, of which one is named: save the result before reading the files.
    """
    find_package_on_workers(docs.sparkSession)
    text = docs.sparkSession.sparkContext.broadcast(read_tokenizer(docs.sparkSession, tokenizer_path))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file = tokenizer_of(text.value), None
        for batch in batches:
            if file is None:
                uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.ids"
                store, path = file_system(uri)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                file = store.open_output_stream(path)
                writer = IdWriter(file, kind)
            ids, counts = encoded(tokenizer, batch.column("text"), end_id)
            writer.add(batch.column("doc_id").fill_null(int(NO_DOC_ID)).to_numpy(), counts, ids)
        if file is not None:
            documents, ids = writer.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "uri": [uri],
                                              "documents": [documents], "ids": [ids]})

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id")
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        written, "part long, uri string, documents long, ids long")


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of the files that ``write_documents`` named, as read back.

    Returns ``doc_id``, ``start``, how many ids all documents before it have, ``n_tokens``,
    and ``ids``, 32-bit little-endian numbers. Raises ValueError on a damaged file.
    """
    find_package_on_workers(files.sparkSession)
    types = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch.column("uri").to_pylist(), batch.column("before").to_pylist()):
                store, path = file_system(uri)
                with store.open_input_file(path) as file:
                    for doc_ids, bounds, ids in IdFile(file).documents():
                        data = pa.py_buffer(ids.astype("<u4").tobytes())
                        places = pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int32).tobytes())
                        yield pa.RecordBatch.from_arrays([
                            pa.array(doc_ids, mask=doc_ids == NO_DOC_ID), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)),
                            pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, places, data])], schema=types)

    # One row for each file, however many documents there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("uri", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "uri")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def archived_ids(docs: DataFrame, tokenizer_path: str, end_id: int = 1, kind: str = "bytes") -> DataFrame:
    """Write the token ids of all documents to files in the checkpoint folder and read them back."""
    scratch = Scratch(docs.sparkSession, "token-ids")
    return read_documents(scratch.save(write_documents(docs, scratch.path("files"), tokenizer_path, end_id, kind), "manifest"))
