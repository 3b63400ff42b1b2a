"""Small result exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small, already ranked result as one header CSV file.

    Only for bounded results (a top-k): the rows are gathered into one task
    so the folder holds a single part file in the DataFrame's order.
    """
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported header CSV back with a declared schema."""
    return spark.read.option("header", True).schema(schema).csv(path)
