"""The text operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turncost.llm import (byte_bpe, curve_shards, digest_index, id_planes, identifiers, mixing, near_copies,
                          quality, repeated_passages, url_filter, warc)

URL_RULES = (
    url_filter.UrlRule(True, "org", "/"),
    url_filter.UrlRule(False, "example.org", "/es/"),
    url_filter.UrlRule(False, "example.org", "/en/1"),
    url_filter.UrlRule(True, "com", "/fr/"),
    url_filter.UrlRule(False, "com", "/de/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return quality.judged(read(spark, folder, "documents"))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal identifiers, and words that give them away."""
    found = identifiers.disclosures(read(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(number(kind[0]) for kind in identifiers.KINDS),
                        F.size("terms").cast("long").alias("n_term"),
                        F.sha2(identifiers.listed(F.col("base")), 256).alias("base_sha256"),
                        identifiers.listed(F.concat("base", "terms")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2 and 1 takes."""
    return mixing.mix(read(spark, folder, "documents"))


def byte_level_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coder = byte_bpe.ByteBpe(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = read(spark, folder, "documents").select("doc_id", coder.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(coder.decode(F.col("ids")), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of documents with equal texts."""
    return digest_index.copies(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and list the records read back."""
    return warc.archived(read(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copies(read(spark, folder, "documents"), width=4)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by the character models."""
    return url_filter.judged_urls(read(spark, folder, "pages"), URL_RULES)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later occurrences of repeated passages."""
    return repeated_passages.without_repeats(read(spark, folder, "documents").select("doc_id", "text"), count="removed_lines").select(
        "doc_id", "removed_lines", F.length("text").cast("long").alias("chars"), "text")


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, in 40 shards of equal row counts along a Hilbert curve."""
    return curve_shards.sharded(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's token ids stand in files of byte planes, and their checksums, as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return id_planes.archived_ids(read(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
