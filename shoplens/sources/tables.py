"""Reading the shop tables from a warehouse folder.

A folder holds one Parquet table per name, ``<folder>/<name>.parquet``
(a file or a directory of part files). Reads are lazy: Catalyst pushes
column selections and filters down into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schema import EVENT_COLUMNS

EVENTS = "shop_events"
ARRIVALS = "event_arrivals"
RAW_ROWS = "event_csv_rows"
LOAD_MANIFEST = "load_manifest"
USER_STORE = "user_features_prior"
PRODUCT_STORE = "product_features_prior"
INTERACTION_STORE = "interaction_features_prior"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str, name: str = EVENTS) -> DataFrame:
    """The event log: the nine event columns, plus ``event_date`` when the
    table is partitioned by it (time filters then prune partitions)."""
    table = read_table(spark, folder, name)
    extra = ["event_date"] if "event_date" in table.columns else []
    return table.select(*EVENT_COLUMNS, *extra)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """An event table written by the ingest (partitioned by event_date)."""
    table = spark.read.parquet(path)
    extra = ["event_date"] if "event_date" in table.columns else []
    return table.select(*EVENT_COLUMNS, *extra)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A Parquet table, or None if nothing was ever written at ``path``.

    Any other failure is raised: a table that can't be read is not an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
