"""Learned user segments keep what k-means promises."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.config import SegmentationConfig
from shoplens.jobs import stores
from shoplens.plans import segments, users

FEATURES = list(SegmentationConfig().features)


def plain_kmeans(points, k, rng):
    """Least sum of squared distances after a random start."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(100):
        near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
    return ((points[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_segments_are_as_good_as_ten_random_starts(spark, sf001, scratch):
    found = {r.user_id: r.segment for r in stores.segment_users(spark, sf001, scratch).collect()}
    features = users.flat_features(stores.feature_events(spark, sf001)).select("user_id", *FEATURES).collect()
    assert set(found) == {r.user_id for r in features}
    table = np.array([r[1:] for r in features], dtype=float)
    table[:, :-1] = np.log1p(np.maximum(table[:, :-1], 0))
    points = (table - table.mean(0)) / table.std(0)
    segment = np.array([found[r.user_id] for r in features])
    sizes = np.bincount(segment)[1:]
    assert len(sizes) == 8 and (sizes > 0).all() and (np.diff(sizes) <= 0).all()
    centres = np.array([points[segment == i + 1].mean(0) for i in range(8)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    own = distances[np.arange(len(points)), segment - 1]
    assert (own <= distances.min(1) + 1e-9).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert own.sum() <= 1.1 * min(plain_kmeans(points, 8, rng) for _ in range(10))
    profiles = spark.read.parquet(f"{scratch}/segment_profiles").orderBy("segment").collect()
    assert [r.users for r in profiles] == sizes.tolist()


@pytest.mark.parametrize("different", [1, 3])
def test_few_different_users(spark, different):
    rows = [(i, *[float(i % different)] * len(FEATURES)) for i in range(10)]
    table = spark.createDataFrame(rows, ", ".join(["user_id long", *[f"{f} double" for f in FEATURES]]))
    found = segments.numbered_by_size(segments.user_groups(segments.scaled_points(table))).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.segment, set()).add(r.user_id % different)
    assert sorted(groups) == list(range(1, different + 1)) and all(len(g) == 1 for g in groups.values())
