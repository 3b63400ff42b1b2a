"""Labels, split, weights, evaluation and the forest's invariants."""

from __future__ import annotations

import datetime as dt
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from shoplens.config import ModelConfig
from shoplens.functions.ids import seeded_hash
from shoplens.jobs import prediction
from shoplens.plans import labels as lab
from shoplens.plans import model as mdl
from shoplens.sources.tables import read_events

SMALL_FOREST = ModelConfig(num_trees=20, max_depth=5)


def test_class_weights_balance(spark):
    train = spark.createDataFrame([(i, 0) for i in range(8)] + [(8, 1), (9, 1)], "user_id bigint, label int")
    got = {r.label: (r.rows, r.weight) for r in lab.class_weights(train).collect()}
    assert got == {0: (8, 0.625), 1: (2, 2.5)}


def test_classification_report_fixture(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    scored = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r["class"]: r for r in mdl.classification_report(scored).collect()}
    assert list(rep) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    one = rep["1"]
    assert abs(one.precision - 2 / 3) < 1e-12 and one.recall == 0.5 and abs(one.f1_score - 4 / 7) < 1e-12
    assert rep["accuracy"].f1_score == 0.7 and rep["accuracy"].precision is None
    assert rep["1"].support == 4 and rep["0"].support == 6 and rep["weighted avg"].support == 10
    zero = rep["0"]
    assert abs(rep["macro avg"].precision - (zero.precision + one.precision) / 2) < 1e-12
    cm = {(r.label, r.prediction): r["count"] for r in mdl.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}


def test_confusion_matrix_has_all_cells(spark):
    scored = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    cm = {(r.label, r.prediction): r["count"] for r in mdl.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_seed_positive_labels_matches_brute_force(spark):
    users = spark.range(1000).select(F.col("id").alias("user_id"), F.lit(0).alias("label"))
    got = {r.user_id for r in lab.seed_positive_labels(users).filter("label = 1").collect()}
    ranked = users.select("user_id", seeded_hash(F.col("user_id"), 42).alias("h")).orderBy("h", "user_id")
    want = {r.user_id for r in ranked.limit(100).collect()}
    assert got == want
    mixed = spark.createDataFrame([(1, 0), (2, 1)], "user_id bigint, label int")
    assert sorted(tuple(r) for r in lab.seed_positive_labels(mixed).collect()) == [(1, 0), (2, 1)]


def test_split_depends_only_on_user(spark):
    users = spark.range(5000).select(F.col("id").alias("user_id"))
    a = {r.user_id: r.split for r in lab.train_test_split(users).collect()}
    b = {r.user_id: r.split for r in lab.train_test_split(users.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.22 < share < 0.28


def test_label_window_edges(spark):
    anchor_day = dt.datetime(2019, 11, 1)
    latest = dt.datetime(2019, 11, 21)
    users = spark.createDataFrame([(1, 20), (2, 20), (3, 20), (4, 20)], "user_id bigint, recency bigint").select(
        "user_id", F.struct(F.col("recency")).alias("rfm_metrics"))
    buys = spark.createDataFrame(
        [(1, anchor_day), (2, anchor_day + dt.timedelta(days=7)), (3, anchor_day + dt.timedelta(days=7, seconds=1)),
         (9, latest)],
        "user_id bigint, event_time timestamp_ntz")
    windows = lab.label_windows(users, buys)
    got = {r.user_id: r.label for r in lab.purchase_labels(windows, buys).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0}


def test_single_class_model_scores_zero(spark):
    train = spark.createDataFrame([(i, 0) + (1.0,) * 11 for i in range(10)],
                                  "user_id bigint, label int, " + ", ".join(f"{f} double" for f in SMALL_FOREST.features))
    fitted = mdl.train_purchase_model(train, SMALL_FOREST)
    scores = fitted.score(train, SMALL_FOREST).collect()
    assert {(r.prediction, r.purchase_probability) for r in scores} == {(0, 0.0)}


def test_forest_learns_planted_signal(spark):
    # Made-up users whose purchase count decides the label, plus noise features.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(600):
        buys = rnd.randint(0, 10)
        features = [float(rnd.randint(0, 50)) for _ in SMALL_FOREST.features]
        features[3] = float(buys)
        rows.append((i, int(buys >= 6)) + tuple(features))
    schema = "user_id bigint, label int, " + ", ".join(f"{f} double" for f in SMALL_FOREST.features)
    data = spark.createDataFrame(rows, schema).withColumn("split", lab.split_column(F.col("user_id")))
    fitted = mdl.train_purchase_model(data.filter("split = 'train'"), SMALL_FOREST)
    scored = fitted.score(data, SMALL_FOREST).join(data.select("user_id", "label", "split"), "user_id")
    assert scored.count() == 600
    assert scored.filter((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0
    assert mdl.roc_auc(scored.filter("split = 'test'")) > 0.9


def test_top_users_ranked_with_ties(spark):
    scores = spark.createDataFrame([(5, 0.9), (3, 0.9), (4, 0.5), (1, 0.1)], "user_id bigint, purchase_probability double")
    got = [tuple(r) for r in mdl.top_predicted_users(scores, 3).collect()]
    assert got == [(1, 3, 0.9), (2, 5, 0.9), (3, 4, 0.5)]


def test_export_writes_plain_csv(spark, sf001):
    import glob

    out = prediction.export_top_predicted_users(spark, sf001)
    rows = out.collect()
    assert 0 < len(rows) <= 10
    probs = [r.purchase_probability for r in rows]
    assert probs == sorted(probs, reverse=True)
    path = out.inputFiles()[0].split(":", 1)[-1]
    text = open(glob.glob(path)[0]).read().splitlines()
    assert text[0] == "user_id,purchase_probability"
    assert len(text) == len(rows) + 1 and all(line.count(",") == 1 for line in text)


def test_fixed_anchor_model_beats_chance(spark, sf001):
    scored = prediction.fixed_anchor_purchase_model(spark, sf001)
    labels = prediction.fixed_anchor_labels(spark, sf001)
    test = scored.filter("split = 'test'").join(labels, "user_id")
    assert mdl.roc_auc(test) > 0.5


def test_prediction_can_seed_labels_that_are_all_alike(spark, sf0001, monkeypatch):
    alike = lambda spark, folder: prediction.train_test_split(spark, folder).select("user_id", F.lit(0).alias("label"))
    monkeypatch.setattr(prediction, "purchase_labels", alike)
    plain, seeded = ModelConfig(num_trees=5), ModelConfig(num_trees=5, seed_single_class=True)
    top = lambda config: [r.purchase_probability for r in prediction.predict_purchases(spark, sf0001, config).collect()]
    assert top(plain) == [0.0] * 10
    assert max(top(seeded)) > 0


@pytest.mark.parametrize("alike", [False, True])
def test_prediction_from_the_log_is_the_same_for_any_partitioning(spark, sf001, scratch, monkeypatch, alike):
    if alike:  # no user buys within the label window
        monkeypatch.setattr(lab, "positive_users", lambda windows, purchases: windows.select("user_id").limit(0))
    runs = []
    for partitions in ("4", "16"):
        monkeypatch.setattr(prediction, "read_events", lambda s, f, n=int(partitions): read_events(s, f).repartition(n))
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        root = f"{scratch}/{partitions}"
        runs.append(sorted(map(tuple, prediction.predict_from_event_log(spark, sf001, root, SMALL_FOREST).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]

    users = {r.user_id for r in read_events(spark, sf001).filter("event_time >= '2019-10-01'").select("user_id").distinct().collect()}
    assert {r[0] for r in runs[0]} == users and len(runs[0]) == len(users)
    assert all(r[1] == f"User {str(r[0])[-6:]}" for r in runs[0])
    assert len({r[4] for r in runs[0]}) > 1
    if alike:
        ranked = sorted(users, key=lambda u: (int(md5(f"label:{u}".encode()).hexdigest()[:8], 16), u))
        assert {r[0] for r in runs[0] if r[2] == 1} == set(ranked[: len(users) // 10])
    top = spark.read.option("header", True).csv(f"{root}/top_buyers").collect()
    assert [float(r.purchase_probability) for r in top] == sorted((r[4] for r in runs[0]), reverse=True)[:10]
