"""Continuous ingest of raw CSV event rows into the event table.

Two streaming queries read the same raw-row stream: one appends the valid
rows to the event table, the other the invalid rows (with their reason) to
quarantine. Both use Spark's file sink, whose metadata log commits each
micro-batch exactly once, and each keeps its own checkpoint, so a restart
resumes without losing or repeating rows. No watermark is set: late rows are
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.raw_csv import invalid_rows, parse_raw_rows, valid_events


def start_ingest(raw_stream: DataFrame, events_path: str, quarantine_path: str, checkpoint_root: str,
                 available_now: bool = True):
    """Start the two ingest queries; returns them (already finished when
    ``available_now``)."""
    parsed = parse_raw_rows(raw_stream)
    events = valid_events(parsed).withColumn("event_date", F.to_date("event_time"))
    bad = invalid_rows(parsed)
    queries = []
    for df, path, name, parts in (
        (events, events_path, "events", ["event_date"]),
        (bad, quarantine_path, "quarantine", []),
    ):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries
