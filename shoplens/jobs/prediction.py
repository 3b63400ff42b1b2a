"""Purchase prediction jobs: labels, split, forest, scores and evaluation.

Labels follow the stored features: each stored user's window is placed back
from the latest purchase by the stored recency. The fixed-anchor jobs give a
leak-free alternative: features from events up to an anchor, labels from the
week after it. Every job trains its forest on the tables as they are.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.config import DEFAULT_FEATURES, DEFAULT_MODEL, FIXED_ANCHOR, FeatureConfig, ModelConfig
from shoplens.functions.ids import display_id
from shoplens.operators.filters import between_times, since
from shoplens.plans import labels as lab
from shoplens.plans import model as mdl
from shoplens.plans import users
from shoplens.session import ensure_utc, run_folder
from shoplens.sources.export import export_csv, read_csv
from shoplens.sources.store import written
from shoplens.sources.tables import USER_STORE, read_events, read_table

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("purchase_probability", T.DoubleType())]
)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, folder, USER_STORE), lab.purchases(read_events(spark, folder))


def label_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored user: anchor, window end and validity."""
    stored, bought = _inputs(spark, folder)
    return lab.label_windows(stored, bought)


def purchase_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day purchase label per stored user."""
    stored, bought = _inputs(spark, folder)
    return lab.purchase_labels(lab.label_windows(stored, bought), bought)


def label_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the labelling."""
    stored, bought = _inputs(spark, folder)
    windows = lab.label_windows(stored, bought)
    return lab.label_diagnostics(windows, lab.purchase_labels(windows, bought), bought)


def seed_positive_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels with a seeded tenth set positive when only one class occurs."""
    return lab.seed_positive_labels(purchase_labels(spark, folder))


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven stored features and the label per stored user."""
    stored, _ = _inputs(spark, folder)
    return lab.training_matrix(stored, purchase_labels(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded hash split of stored users into train and test."""
    stored, _ = _inputs(spark, folder)
    return lab.train_test_split(stored)


def _split_matrix(spark: SparkSession, folder: str, config: ModelConfig) -> DataFrame:
    stored, _ = _inputs(spark, folder)
    labels = purchase_labels(spark, folder)
    if config.seed_single_class:
        # Another seed than the split's, whose smallest hashes are all test users.
        labels = lab.seed_positive_labels(labels, config.seed + 1, config.seed_fraction)
    matrix = lab.training_matrix(stored, labels)
    return matrix.withColumn("split", lab.split_column(F.col("user_id"), config))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from the training rows."""
    train = _split_matrix(spark, folder, DEFAULT_MODEL).filter(F.col("split") == "train")
    return lab.class_weights(train)


def _model(spark: SparkSession, folder: str, config: ModelConfig = DEFAULT_MODEL) -> mdl.PurchaseModel:
    train = _split_matrix(spark, folder, config).filter(F.col("split") == "train")
    return mdl.train_purchase_model(train, config)


def train_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest; one row per feature with its importance.

    A single-class training set fits no forest and reports importance 0.
    """
    fitted = _model(spark, folder)
    features = list(DEFAULT_MODEL.features)
    if fitted.pipeline is None:
        importances = [0.0] * len(features)
    else:
        importances = fitted.pipeline.stages[-1].featureImportances.toArray().tolist()
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(features, importances))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def score_all_users(spark: SparkSession, folder: str, config: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Prediction and purchase probability for every stored user."""
    return _model(spark, folder, config).score(training_matrix(spark, folder))


def _scored_test(spark: SparkSession, folder: str) -> DataFrame:
    matrix = written(_split_matrix(spark, folder, DEFAULT_MODEL), f"{run_folder(spark, 'scored_test')}/matrix")
    fitted = mdl.train_purchase_model(matrix.filter(F.col("split") == "train"))
    return fitted.score(matrix.filter(F.col("split") == "test"), keep=("label",))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 on the test users."""
    return mdl.classification_report(_scored_test(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test users per (label, prediction)."""
    return mdl.confusion_matrix(_scored_test(spark, folder))


def top_predicted_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored users most likely to purchase."""
    return mdl.top_predicted_users(score_all_users(spark, folder))


def export_top_predicted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top ten as one header CSV file and read it back."""
    path = f"{run_folder(spark, 'top_predicted_users')}/top_predicted_users"
    return _export_top(spark, folder, path)


def _export_top(spark: SparkSession, folder: str, path: str, scores: DataFrame | None = None) -> DataFrame:
    scores = scores if scores is not None else score_all_users(spark, folder)
    top = mdl.top_predicted_users(scores).orderBy("rank").select("user_id", "purchase_probability")
    export_csv(top, path)
    return read_csv(spark, path, EXPORT_SCHEMA)


def _trained_scores(matrix: DataFrame, root: str, config: ModelConfig) -> DataFrame:
    """Train on a matrix with label and split, score all its users, evaluate.

    Writes the scores, and the classification report and confusion matrix of the
    test users, under ``root``. Returns the scores with label and split.
    """
    matrix = written(matrix, f"{root}/matrix")
    fitted = mdl.train_purchase_model(matrix.filter(F.col("split") == "train"), config)
    scores = written(fitted.score(matrix, config, keep=("label", "split")), f"{root}/scores")
    test = scores.filter(F.col("split") == "test")
    mdl.classification_report(test).write.parquet(f"{root}/classification_report")
    mdl.confusion_matrix(test).write.parquet(f"{root}/confusion_matrix")
    return scores


def predict_purchases(spark: SparkSession, folder: str, config: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Label, train, evaluate, score everyone and export the top ten.

    Under one run folder: the training matrix, every stored user's score, the
    classification report and confusion matrix of the test users, and the
    top-ten CSV. Returns the exported ranking as read back from its CSV file.
    Where all users have the same label no model can be fitted, unless
    ``config.seed_single_class`` marks a seeded tenth as buyers.
    """
    root = run_folder(spark, "predict_purchases")
    scores = _trained_scores(_split_matrix(spark, folder, config), root, config)
    return _export_top(spark, folder, f"{root}/top_predicted_users", scores)


#: Text that seeds the draw of positive labels, apart from the split's seed.
LABEL_SEED = "label"


def predict_from_event_log(
    spark: SparkSession, folder: str, root: str | None = None, config: ModelConfig = DEFAULT_MODEL
) -> DataFrame:
    """Predict buyers from the event log alone, without stored features.

    Builds fresh features, labels users from their fresh recency, marks a seeded
    tenth as buyers (with a warning) if only one label occurs, trains, and scores
    every user. Under ``root``: the matrix, the scores, precision, recall and F1 on
    the test users, and the ten most likely buyers as a CSV file.
    """
    ensure_utc(spark)
    root = root or run_folder(spark, "predict_from_event_log")
    events = read_events(spark, folder)
    recent = since(events, DEFAULT_FEATURES.cutoff)
    features = written(users.flat_features(recent), f"{root}/features")

    bought = lab.purchases(events)
    windows = lab.label_windows(features.select("user_id", F.struct("recency").alias("rfm_metrics")), bought, config.label_days)
    labels = written(lab.purchase_labels(windows, bought), f"{root}/labels")
    if labels.select("label").distinct().count() == 1:
        log.warning("all users have the same label; a seeded tenth of them is marked as buyers")
        labels = lab.seed_positive_labels(labels, LABEL_SEED, config.seed_fraction)
    matrix = features.join(labels, "user_id").withColumn("split", lab.split_column(F.col("user_id"), config))

    scores = _trained_scores(matrix, root, config)
    for row in spark.read.parquet(f"{root}/classification_report").collect():  # a few rows
        log.info("test users: %s", row.asDict())
    shown = display_id(F.col("user_id")).alias("display_id")
    top = mdl.top_predicted_users(scores, config.top_k).orderBy("rank")
    export_csv(top.select("user_id", shown, "purchase_probability"), f"{root}/top_buyers")
    return scores.select("user_id", shown, "label", "split", "purchase_probability")


# --- fixed anchor ------------------------------------------------------------


def fixed_anchor_labels(spark: SparkSession, folder: str, anchor: dt.datetime = FIXED_ANCHOR) -> DataFrame:
    """Users active before the anchor, labelled by a purchase in the week after."""
    ensure_utc(spark)
    return lab.fixed_anchor_labels(read_events(spark, folder), anchor)


def fixed_anchor_matrix(events: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Features from events in [cutoff, anchor] (recency to the anchor) and labels."""
    window = between_times(events, DEFAULT_FEATURES.cutoff, anchor)
    config = FeatureConfig(cutoff=DEFAULT_FEATURES.cutoff, as_of=anchor)
    labels = lab.fixed_anchor_labels(events, anchor)
    return users.flat_features(window, config).join(labels, "user_id")


def fixed_anchor_purchase_model(spark: SparkSession, folder: str, anchor: dt.datetime = FIXED_ANCHOR) -> DataFrame:
    """Train on the fixed-anchor matrix; probability and split per user."""
    ensure_utc(spark)
    matrix = fixed_anchor_matrix(read_events(spark, folder), anchor).withColumn("split", lab.split_column(F.col("user_id")))
    matrix = written(matrix, f"{run_folder(spark, 'fixed_anchor_purchase_model')}/matrix")
    fitted = mdl.train_purchase_model(matrix.filter(F.col("split") == "train"))
    return fitted.score(matrix, keep=("split",)).select("user_id", "split", "purchase_probability")
