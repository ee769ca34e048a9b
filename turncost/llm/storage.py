"""Intermediate tables in the shared checkpoint folder.

A saved table cuts lineage, survives lost executors and gives the next join a plain scan
on that side, which lets adaptive execution split skewed partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import turncost
from turncost.session import work_dir


def find_package_on_workers(spark: SparkSession) -> None:
    """Let Python workers also look for this package where this process found it."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(turncost.__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if folder not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, folder])


def file_system(uri: str):
    """The pyarrow file system that a task reads or writes a file of its own in, and the path there."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class Scratch:
    """One run's folder of intermediate Parquet tables."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_dir(spark, label)
        self._made: list[tuple[DataFrame, str]] = []

    def path(self, name: str) -> str:
        """A new path below the run's folder."""
        return f"{self.root}/{len(self._made):03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = self.path(name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((saved, path))
        return saved

    def forget(self, *tables: DataFrame) -> None:
        """Delete tables that this run saved and no longer reads."""
        jvm = self.spark.sparkContext._jvm
        for made in [path for saved, path in self._made if any(saved is t for t in tables)]:
            path = jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
