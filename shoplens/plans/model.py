"""The purchase-propensity forest: training, scoring and evaluation.

Training runs on ``pyspark.ml``'s distributed random forest. Everything
around it stays lazy; only the fitted model and a handful of scalars (row and
class counts) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shoplens.config import DEFAULT_MODEL, ModelConfig
from shoplens.operators.ranking import top_k
from shoplens.plans.labels import class_weights

CLASSES = (0, 1)


def model_input(matrix: DataFrame, config: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Feature columns as doubles; a missing stored value counts as 0."""
    return matrix.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in config.features})


class PurchaseModel:
    """A fitted forest, or the constant answer when training saw one class."""

    def __init__(self, pipeline: PipelineModel | None, single_class: int | None):
        self.pipeline = pipeline
        self.single_class = single_class

    def score(self, matrix: DataFrame, config: ModelConfig = DEFAULT_MODEL, keep: tuple[str, ...] = ()) -> DataFrame:
        """user_id, prediction (1 when P(1) > 0.5) and purchase_probability.

        ``keep`` names further columns of ``matrix`` to hand through.
        """
        if self.pipeline is None:
            return matrix.select(
                "user_id",
                *keep,
                F.lit(self.single_class).cast("int").alias("prediction"),
                F.lit(0.0).alias("purchase_probability"),
            )
        scored = self.pipeline.transform(model_input(matrix, config))
        prob = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
        return scored.select(
            "user_id",
            *keep,
            (prob > 0.5).cast("int").alias("prediction"),
            prob.alias("purchase_probability"),
        )


def train_purchase_model(train: DataFrame, config: ModelConfig = DEFAULT_MODEL) -> PurchaseModel:
    """Fit the forest on training rows (user_id, features, label).

    Class weights are balanced (n / (k * n_c)). The training frame is persisted
    for the forest's many passes, memory first, spilling to disk.

    The same rows give the same forest on any cluster: their places depend only
    on their number and ids, and the weights are multiples of 2**-20, whose sums
    are exact in any order.
    """
    weights = {r.label: (r.rows, round(r.weight * 2**20) / 2**20) for r in class_weights(train).collect()}  # one per class
    if len(weights) <= 1:
        return PurchaseModel(None, next(iter(weights), 0))
    rows = sum(n for n, _ in weights.values())
    partitions = max(config.least_partitions, -(-rows // config.partition_rows))
    weight = F.when(F.col("label") == 1, weights[1][1]).otherwise(weights[0][1])
    weighted = model_input(train, config).withColumn("weight", weight)
    weighted = weighted.repartition(partitions, "user_id").sortWithinPartitions("user_id")
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembler = VectorAssembler(inputCols=list(config.features), outputCol="features")
        forest = RandomForestClassifier(
            labelCol="label",
            featuresCol="features",
            weightCol="weight",
            numTrees=config.num_trees,
            maxDepth=config.max_depth,
            maxBins=config.max_bins,
            featureSubsetStrategy=config.feature_subset,
            seed=config.seed,
            maxMemoryInMB=config.max_memory_mb,
            cacheNodeIds=config.cache_node_ids,
        )
        pipeline = Pipeline(stages=[assembler, forest]).fit(weighted)
    finally:
        weighted.unpersist()
    return PurchaseModel(pipeline, None)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (label, prediction), all four cells present."""
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in CLASSES for b in CLASSES], "label int, prediction int")
    return (
        grid.join(counts, ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("label", "prediction")
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted averages. Zero denominators give 0.

    The test rows are reduced to at most four (label, prediction) counts
    first; every later step works on those few rows.
    """
    cells = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    tallies = cells.select(
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.col("n").alias("actual"), F.lit(0).cast("bigint").alias("predicted"),
                         F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp")),
                F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("actual"),
                         F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("t")
    ).select("t.*")
    per_class = tallies.groupBy("cls").agg(
        F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    metrics = per_class.select(
        F.col("cls").cast("string").alias("class"), p.alias("precision"), r.alias("recall"), "actual", "tp"
    ).withColumn(
        "f1_score",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    )
    total = metrics.select(F.sum("actual")).scalar()
    correct = metrics.select(F.sum("tp")).scalar()
    class_rows = metrics.select(
        F.lit(0).alias("ord"), "class", "precision", "recall", "f1_score", F.col("actual").cast("bigint").alias("support")
    )
    accuracy = scored.sparkSession.range(1).filter(total.isNotNull()).select(
        F.lit(1).alias("ord"),
        F.lit("accuracy").alias("class"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.when(total > 0, correct / total).otherwise(0.0).alias("f1_score"),
        total.cast("bigint").alias("support"),
    )
    macro = metrics.agg(
        F.lit(2).alias("ord"),
        F.lit("macro avg").alias("class"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1_score").alias("f1_score"),
        F.sum("actual").cast("bigint").alias("support"),
    )
    weighted = metrics.agg(
        F.lit(3).alias("ord"),
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("actual")) / F.sum("actual")).alias("precision"),
        (F.sum(F.col("recall") * F.col("actual")) / F.sum("actual")).alias("recall"),
        (F.sum(F.col("f1_score") * F.col("actual")) / F.sum("actual")).alias("f1_score"),
        F.sum("actual").cast("bigint").alias("support"),
    )
    return class_rows.unionByName(accuracy).unionByName(macro).unionByName(weighted).orderBy("ord", "class").drop("ord")


def top_predicted_users(scores: DataFrame, k: int = DEFAULT_MODEL.top_k) -> DataFrame:
    """The k users with the highest probability, ties by user_id."""
    ranked = top_k(scores, k, [F.desc("purchase_probability"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "purchase_probability")


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``purchase_probability`` against ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="purchase_probability", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))
