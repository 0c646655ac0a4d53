"""Column selection that survives tables with extra or clashing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import save_table


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, also when others differ only in case.

    The first column of a name counts.  Nothing else of ``df`` reaches the
    result, so the column names of an operator's own work can't clash.
    """
    positions = [df.columns.index(name) for name in names]
    numbered = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return numbered.select(*[F.col(f"_{i}").alias(name) for i, name in zip(positions, names)])


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, on whatever store Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store_numbered(df: DataFrame, job: str) -> DataFrame:
    """Store ``df`` with its columns named ``_0``, ``_1`` and so on, and a number ``_row`` that only one row has.

    The numbers tell rows apart that have no id or repeat one; being stored, they are the same on every read.
    """
    numbered = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return save_table(numbered.withColumn("_row", F.monotonically_increasing_id()), job)
