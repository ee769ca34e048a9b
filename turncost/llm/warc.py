"""Web archives: WARC records in Zstandard frames, one frame a record.

Each archive begins with a skippable frame that holds the dictionary its records are
compressed with. Spark deals out the pages and the archives; each task streams one record
at a time through a file of the store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch, file_system, find_package_on_workers

# The dictionary frame's magic number, from the skippable range of the Zstandard format.
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 256, 1 << 22, 1 << 15


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None, digest: str) -> str:
    """A UUID that holds a page's 64-bit id; a page without one gets a UUID of its payload."""
    if page_id is None:
        return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest)}"
    bits = f"{page_id & (1 << 64) - 1:016x}"
    return f"urn:uuid:0000{bits[:4]}-0000-8000-8000-{bits[4:]}"


def page_of(uri: str) -> int | None:
    """The page id in a record's UUID."""
    if "-0000-8000-8000-" not in uri:
        return None
    bits = uri.removeprefix("urn:uuid:0000").replace("-0000-8000-8000-", "")
    return struct.unpack(">q", bytes.fromhex(bits))[0]


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``refers_to``, which leaves the payload out."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_uri(page_id, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{record_uri(refers_to, digest)}>"}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), "", ""]).encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """What a record says, after checking its version, headers, lengths and digest."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"} - fields.keys()
    if not mark or version not in ("WARC/1.0", "WARC/1.1") or missing:
        raise ValueError(f"not a whole WARC header: {version[:40]!r} lacks {sorted(missing)}")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a block of {length} bytes doesn't end its record of {len(data)}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    says = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in http.decode("utf-8").split("\r\n"))}
    kind, digest, size = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), int(says["content-length"])
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its length and digest")
    if kind == "revisit" and (payload or "warc-refers-to" not in fields):
        raise ValueError(f"the revisit {fields['warc-record-id']} has a payload or refers to nothing")
    refers = fields.get("warc-refers-to")
    return {"page_id": page_of(fields["warc-record-id"].strip("<>")), "url": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": refers and page_of(refers.strip("<>")), "payload": payload if kind == "response" else None}


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on sample records; empty if they are too few or too short for one."""
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES or len(samples) < 16:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_frames(file, records: Iterator[bytes]) -> int:
    """Write an archive: the dictionary's skippable frame, then a frame for each record."""
    first, size = [], 0
    for item in islice(records, SAMPLE_RECORDS):
        first.append(item)
        size += len(item)
        if size > SAMPLE_BYTES:
            break
    words = dictionary(first)
    packed = zstandard.ZstdCompressor(level=3).compress(words)
    file.write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
    press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    count = 0
    for group in (first, records):
        for item in group:
            file.write(press.compress(item))
            count += 1
    return count


def read_frames(file) -> Iterator[bytes]:
    """The records of an archive, one decoded frame each; raises ValueError if it is cut short."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    words = file.read(size)
    if words[:4] == struct.pack("<I", ZSTD_MAGIC):
        words = zstandard.ZstdDecompressor().decompress(words)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    data = file.read(READ_BYTES)
    while data:
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive each partition of ``pages`` (page_id, url, payload, refers_to) in a file below ``folder``.

    Returns the archives' uri and records. A task that runs twice writes two files; only the
    one whose row Spark keeps is named, so save the result before reading it.
    """

    find_package_on_workers(pages.sparkSession)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                    yield record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)

        rows = records()
        first = next(rows, None)
        if first is None:
            return
        uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        store, path = file_system(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path) as file:
            count = write_frames(file, (r for part in ([first], rows) for r in part))
        yield pa.RecordBatch.from_pydict({"uri": [uri], "records": [count]})

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(written, "uri string, records long")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives whose addresses are in column ``uri``, checked.

    Raises ValueError on a damaged archive rather than leave records out.
    """
    find_package_on_workers(archives.sparkSession)
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (x.as_py() for batch in batches for x in batch.column("uri")):
            store, path = file_system(uri)
            with store.open_input_stream(path) as file:
                rows = (parsed(r) | ({} if with_payload else {"payload": None}) for r in read_frames(file))
                while some := list(islice(rows, 256)):
                    yield pa.RecordBatch.from_pylist(some, schema=types)

    return archives.select("uri").mapInArrow(read, schema)


def archived(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Write every page to archives, payload its html, and return their records as read back.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it. Null html is an empty payload, a null url
    an empty one. Rows repeated with the smallest page_id are all responses; so are pages
    whose payload only pages without an id have.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long = F.octet_length("payload") >= least_revisit_bytes
    first = scratch.save(rows.filter(long).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "first")
    linked = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    archives = scratch.save(write_archives(linked, scratch.path("archives")), "manifest")
    one_each = max(1, min(archives.count(), 10_000))
    return read_archives(archives.repartition(one_each), with_payload=False).drop("payload")
