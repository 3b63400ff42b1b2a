"""Streaming reads of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


FILES_PER_TRIGGER = 1_000


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """A Parquet table (a folder of files, or one file) as a streaming source.

    New files appearing in the folder are picked up by later micro-batches;
    files are taken oldest first. The schema is declared (taken from the
    current files when not given) so the stream never infers it. A micro-batch
    takes at most ``max_files_per_trigger`` files; the rest follow in later ones.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # Streams take a single file only from a pattern, which also fits a folder.
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{parent}/{{{name}}}")
