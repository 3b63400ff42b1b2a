"""Jobs that write, run twice on one target: nothing is loaded or counted twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.jobs import stores, streaming
from shoplens.schema import USER_KEY
from shoplens.sources.store import VersionedStore


@pytest.mark.parametrize(
    "job", [stores.upsert_user_features, stores.upsert_product_features, stores.upsert_interaction_features]
)
def test_upserts_build_on_the_newest_version(spark, sf0001, scratch, job):
    first = job(spark, sf0001, root=scratch)
    rows = first.drop("last_updated")
    again = job(spark, sf0001, root=scratch)
    assert first.count() == again.count() > 0
    stamps = [df.agg(F.max("last_updated")).first()[0] for df in (first, again)]
    assert stamps[0] < stamps[1]
    assert len(VersionedStore(spark, scratch, USER_KEY).versions()) == 2
    plain = [c for c, kind in rows.dtypes if not kind.startswith("map")]
    assert rows.select(plain).exceptAll(again.select(plain)).isEmpty()


def test_refresh_finds_nothing_stale_the_second_time(spark, sf0001, scratch):
    first = stores.incremental_feature_refresh(spark, sf0001, root=scratch)
    again = stores.incremental_feature_refresh(spark, sf0001, root=scratch)
    latest = lambda df: df.agg(F.max("last_updated"), F.count(F.lit(1))).first()
    assert latest(first) == latest(again)


@pytest.mark.parametrize(
    "job",
    [
        streaming.streaming_event_type_counts,
        streaming.streaming_interaction_counts,
        streaming.streaming_purchase_funnel,
        streaming.stream_ingest_event_files,
    ],
)
def test_streams_go_on_from_their_checkpoint(spark, sf0001, scratch, job):
    first = sorted(map(str, job(spark, sf0001, root=scratch).collect()))
    assert first
    assert sorted(map(str, job(spark, sf0001, root=scratch).collect())) == first
