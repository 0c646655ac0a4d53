"""Stored tables that grow or change by whole publications.

A writer puts its tables into a fresh folder and, last of all, names that
folder in a small log.  Readers see the folders in the log and nothing else,
so a stopped run changes nothing, and a reader never meets half a load.  The
log is a Parquet table: any store that Spark writes to will do.  There must be one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketlens.session import settings

_LOG = "version long, replaces boolean, name string, folder string"


class Publication:
    """Tables that become visible together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, table: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Store one table, if need be in few files for each value of ``by``, and read it back."""
        writer = df.write if by is None else df.hint("rebalance", F.col(by)).write.partitionBy(by)
        with settings(self.spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            writer.parquet(f"{self.folder}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{table}")


class PublishedTables:
    """The tables under one folder, as far as they are published."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def log(self) -> list[Row]:
        """One row per name that was published since the last replacement, in order."""
        try:
            rows = self.spark.read.schema(_LOG).parquet(f"{self.folder}/log").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        start = max((row.version for row in rows if row.replaces), default=0)
        return sorted((row for row in rows if row.version >= start), key=lambda row: (row.version, row.name))

    def read(self, table: str) -> DataFrame | None:
        """All published rows of a table; None before the first publication."""
        folders = dict.fromkeys(row.folder for row in self.log())
        parts = [self.spark.read.parquet(f"{self.folder}/{folder}/{table}") for folder in folders]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def begin(self) -> Publication:
        """A fresh place for tables that nobody sees yet."""
        return Publication(self.spark, f"{self.folder}/{uuid.uuid4().hex}")

    def publish(self, publication: Publication, names: Sequence[str], replace: bool = False) -> None:
        """Make tables visible under ``names``, beside those published before or instead of them."""
        version = max((row.version for row in self.log()), default=0) + 1
        folder = publication.folder.rsplit("/", 1)[1]
        rows = [(version, replace, name, folder) for name in names]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
