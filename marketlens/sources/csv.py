"""CSV uploads: typed reads and publishing a folder of CSV files as catalog tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV with a header row as a typed table (types inferred unless a schema is given)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def dataset_table_name(file_name: str) -> str:
    """``dataset_`` plus the file name up to its first dot, lower-cased, spaces as underscores."""
    stem = os.path.basename(file_name).split(".", 1)[0]
    return "dataset_" + re.sub(r" ", "_", stem.lower())


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder`` (listed by Spark, on any file system)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", "false").load(folder).select("path"))
    return sorted(r.path for r in files.collect())


def publish_csv_tables(spark: SparkSession, folder: str, target_root: str) -> DataFrame:
    """Create or replace one catalog table per CSV file in ``folder``.

    Each file is read by the executors, written as Parquet under
    ``target_root/<table>`` and registered as an external table, replacing
    any previous definition.  Returns one row per published table.
    """
    published = []
    for path in list_csv_files(spark, folder):
        name = dataset_table_name(path)
        df = read_csv(spark, path)
        location = os.path.join(target_root, name)
        df.write.mode("errorifexists").parquet(location)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source="parquet")
        published.append((name, path, location))
    rows = spark.createDataFrame(published, "table_name string, source string, location string")
    counts = [spark.table(n).agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, _, _ in published]
    if not counts:
        return rows.withColumn("rows", F.lit(0).cast("bigint"))
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return rows.join(total, "table_name", "left")
