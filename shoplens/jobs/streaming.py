"""Streaming jobs: the folder's tables read as streams, processed to the end.

Each job reads a table of the folder as a file stream, runs the streaming
query until everything available is processed (``availableNow``), and
returns the maintained table as a reader sees it. Checkpoints and outputs go
under ``root``: a later run with the same ``root`` goes on from the checkpoint
and takes only what is new. Without ``root`` a fresh folder is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import EVENT_SCHEMA, LOADED_EVENT_SCHEMA, RAW_ROW_SCHEMA
from shoplens.session import ensure_utc, run_folder
from shoplens.sources.raw_csv import LOADED_COLUMNS
from shoplens.sources.tables import EVENTS, RAW_ROWS, table_path, read_if_exists
from shoplens.streaming import aggregates as agg
from shoplens.streaming.ingest import start_ingest
from shoplens.streaming.sink import ChangelogTable, run_available
from shoplens.streaming.sources import stream_table


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _event_stream(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return stream_table(spark, table_path(folder, EVENTS), EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())


def maintain(spark: SparkSession, stream: DataFrame, root: str, keys, schema) -> ChangelogTable:
    """Run ``stream`` into a changelog table under ``root`` until caught up.

    State grows with the users and products seen, so it is kept on disk.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    table = ChangelogTable(spark, f"{root}/table", keys, schema)
    run_available(stream, table, f"{root}/checkpoint")
    return table


def streaming_event_type_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running count per event type from the event stream."""
    root = root or run_folder(spark, "streaming_event_type_counts")
    stream = agg.event_type_counts(_event_stream(spark, folder))
    return maintain(spark, stream, root, ["event_type"], agg.EVENT_TYPE_COUNTS_SCHEMA).snapshot()


def streaming_hourly_volume(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Events per one-hour event-time window from the event stream."""
    root = root or run_folder(spark, "streaming_hourly_volume")
    stream = agg.hourly_volume(_event_stream(spark, folder))
    return maintain(spark, stream, root, ["window_start"], agg.HOURLY_VOLUME_SCHEMA).snapshot()


def streaming_interaction_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per user-product counts, score and last interaction from the stream."""
    root = root or run_folder(spark, "streaming_interaction_counts")
    stream = agg.interaction_counts(_event_stream(spark, folder))
    return maintain(spark, stream, root, ["user_id", "product_id"], agg.INTERACTION_COUNTS_SCHEMA).snapshot()


def streaming_user_last_seen(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per user first and last event time and event count from the stream."""
    root = root or run_folder(spark, "streaming_user_last_seen")
    stream = agg.user_last_seen(_event_stream(spark, folder))
    return maintain(spark, stream, root, ["user_id"], agg.USER_LAST_SEEN_SCHEMA).snapshot()


def streaming_purchase_funnel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct viewers, carters and purchasers maintained from the stream."""
    root = root or run_folder(spark, "streaming_purchase_funnel")
    stream = agg.user_stages(_event_stream(spark, folder))
    table = maintain(spark, stream, root, ["user_id"], agg.USER_STAGES_SCHEMA)
    return agg.funnel_from_stages(table.snapshot())


def stream_ingest_event_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest the raw-row stream into an event table and quarantine."""
    ensure_utc(spark)
    root = root or run_folder(spark, "stream_ingest")
    raw = stream_table(spark, table_path(folder, RAW_ROWS), RAW_ROW_SCHEMA)
    start_ingest(raw, f"{root}/events", f"{root}/quarantine", f"{root}/checkpoints")
    loaded = read_if_exists(spark, f"{root}/events", LOADED_EVENT_SCHEMA)
    loaded = loaded if loaded is not None else spark.createDataFrame([], LOADED_EVENT_SCHEMA)
    return loaded.select(*LOADED_COLUMNS)
