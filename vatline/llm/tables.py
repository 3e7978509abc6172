"""Reading corpus tables and writing intermediate ones to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatline.session import scratch_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One Parquet table of a data root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back.

    This cuts the lineage: later steps survive lost executors without
    computing `df` again, and every step sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, whatever uses it later.

    Spark copies the expression of an ordinary column into the lambdas and
    filters that use it, where it would run again for every array element.
    It never does so with a generated column.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
