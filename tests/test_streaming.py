"""Streaming aggregates: batch boundaries and restarts do not change results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.jobs import reports
from shoplens.plans import reports as report_plans
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.tables import read_events
from shoplens.streaming import aggregates as agg
from shoplens.streaming.sink import ChangelogTable, run_available
from shoplens.streaming.sources import stream_table


def write_parts(events, folder: str, parts: range, of: int) -> None:
    """Append the rows whose content hash falls in each of ``parts``, one file each."""
    tagged = events.withColumn("_part", F.pmod(F.hash(*events.columns), F.lit(of)))
    for i in parts:
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_counts_survive_restarts_and_batches(spark, sf0001, scratch):
    events = read_events(spark, sf0001)
    incoming = f"{scratch}/incoming"
    write_parts(events, incoming, range(0, 3), 5)
    table = ChangelogTable(spark, f"{scratch}/table", ["event_type"], agg.EVENT_TYPE_COUNTS_SCHEMA)

    def run():
        stream = stream_table(spark, incoming, EVENT_SCHEMA, max_files_per_trigger=1)
        run_available(agg.event_type_counts(stream), table, f"{scratch}/checkpoint")

    run()
    first = {r.event_type: r["count"] for r in table.snapshot().collect()}
    write_parts(events, incoming, range(3, 5), 5)
    run()
    run()
    got = {r.event_type: r["count"] for r in table.snapshot().collect()}
    want = {r.event_type: r["count"] for r in report_plans.event_type_distribution(events).collect()}
    assert got == want
    assert all(got[k] >= v for k, v in first.items())


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["event_type"], agg.EVENT_TYPE_COUNTS_SCHEMA)
    batch = spark.createDataFrame([("view", 3)], "event_type string, count bigint")
    table.write_batch(batch, 0)
    table.write_batch(spark.createDataFrame([("view", 99)], "event_type string, count bigint"), 0)
    table.write_batch(spark.createDataFrame([("view", 5)], "event_type string, count bigint"), 1)
    assert [tuple(r) for r in table.snapshot().collect()] == [("view", 5)]


def test_unfinished_attempt_is_ignored(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["event_type"], agg.EVENT_TYPE_COUNTS_SCHEMA)
    table.write_batch(spark.createDataFrame([("view", 3)], "event_type string, count bigint"), 0)
    orphan = spark.createDataFrame([("view", 42, 1, "dead")], "event_type string, count bigint, _batch bigint, _attempt string")
    orphan.write.mode("append").partitionBy("_batch", "_attempt").parquet(table.data_path)
    assert [tuple(r) for r in table.snapshot().collect()] == [("view", 3)]


def test_stream_funnel_equals_batch_funnel(spark, sf0001):
    from shoplens.jobs import streaming

    got = [tuple(r) for r in streaming.streaming_purchase_funnel(spark, sf0001).collect()]
    want = [tuple(r) for r in reports.purchase_funnel(spark, sf0001).collect()]
    assert got == want


def test_stream_table_reads_single_file(spark, sf0001):
    path = os.path.join(sf0001, "shop_events.parquet")
    stream = stream_table(spark, path)
    assert stream.isStreaming


def test_compaction_keeps_the_table(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["event_type"], agg.EVENT_TYPE_COUNTS_SCHEMA)
    rows = lambda pairs: spark.createDataFrame(pairs, "event_type string, count bigint")
    table.write_batch(rows([("view", 3), ("cart", 1)]), 0)
    table.write_batch(rows([("view", 5)]), 1)
    assert table.compact() == 1
    table.write_batch(rows([("cart", 2), ("purchase", 1)]), 2)
    table.write_batch(rows([("cart", 9)]), 2)
    assert sorted(tuple(r) for r in table.snapshot().collect()) == [("cart", 2), ("purchase", 1), ("view", 5)]


def test_automatic_compaction(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["event_type"], agg.EVENT_TYPE_COUNTS_SCHEMA, compact_every=2)
    for i in range(5):
        table.write_batch(spark.createDataFrame([("view", i + 1)], "event_type string, count bigint"), i)
    assert table._latest_base()[0] == 3
    assert [tuple(r) for r in table.snapshot().collect()] == [("view", 5)]
