"""Reading the decoded chain tables.

Every table is read with its declared schema.  Event tables may hold
re-delivered copies of an event; :meth:`ChainTables.events` keeps one row
per event identity after projecting only the columns a report needs, so
the de-duplication shuffle moves as few bytes as possible.  Tables written
by the ingest jobs are already de-duplicated; open them with
``deduplicated=True`` to skip that shuffle entirely.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import EVENT_KEYS, TABLE_SCHEMAS


class ChainTables:
    """Access to the chain tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, deduplicated: bool = False,
                 paths: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.deduplicated = deduplicated
        self._paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self._paths.get(name) or os.path.join(self.folder, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The table as stored, repeats included, with its declared schema."""
        schema = TABLE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def events(self, name: str, columns: Sequence[str] | None = None, where=None) -> DataFrame:
        """One row per event of an event table, restricted to ``columns`` and ``where``.

        Filters are applied before the de-duplication so they reach the scan;
        the identity columns are always kept so copies collapse correctly.
        """
        df = self.raw(name)
        if where is not None:
            df = df.where(where)
        keys = EVENT_KEYS.get(name, ())
        if columns is not None:
            wanted = list(dict.fromkeys([*keys, *columns]))
            df = df.select(*wanted)
        if not self.deduplicated and keys:
            # Copies of an event are identical in every column, so a distinct over the
            # projected columns (identity included) keeps one row per event.  Grouping
            # keys of any type run as a hash aggregate, unlike first() buffers on binary
            # columns, which force a sort-based aggregate.
            df = df.distinct()
        if columns is not None:
            df = df.select(*columns)
        return df
