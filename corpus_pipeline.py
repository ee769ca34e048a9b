"""From raw documents to token ids: filter, de-duplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turncost.llm import byte_bpe, mixing, near_copies, quality, repeated_passages
from turncost.llm.storage import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality.kept(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without later occurrences of passages that repeat."""
    return repeated_passages.without_repeats(docs).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies, by five-word shingles and a similarity of 0.8."""
    return near_copies.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix by source weights takes them."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coder = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = docs.select("doc_id", "source", "text", coder.encode(F.col("text")).alias("ids"))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return ids.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                      (coder.decode(F.col("ids")) == text).alias("decodes"))


STAGES = [
    ("quality rules", good_documents),
    ("repeated passages", without_repeated_passages),
    ("near copies", one_of_near_copies),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
