"""Groups of users who behave alike, learned by k-means."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shoplens.config import DEFAULT_SEGMENTATION, SegmentationConfig


def scaled_points(features: DataFrame, config: SegmentationConfig = DEFAULT_SEGMENTATION) -> DataFrame:
    """Features with mean 0 and standard deviation 1 over all users.

    Counts and amounts enter as ln(1 + value), so that a few heavy users don't
    decide the groups. A feature that is the same for all users becomes 0.
    """
    def entered(name: str):
        value = F.col(name).cast("double")
        return value if name in config.as_they_are else F.log1p(F.greatest(value, F.lit(0.0)))

    values = features.select("user_id", *[entered(name).alias(name) for name in config.features])
    stats = values.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in config.features for f in (F.avg, F.stddev_pop)]).first()

    def scaled(name: str):
        mean, spread = stats[f"avg_{name}"], stats[f"stddev_pop_{name}"]
        return (F.col(name) - mean) / spread if spread and spread > 1e-12 * (1 + abs(mean)) else F.lit(0.0)

    return values.select("user_id", *[scaled(name).alias(name) for name in config.features])


def user_groups(points: DataFrame, config: SegmentationConfig = DEFAULT_SEGMENTATION) -> DataFrame:
    """user_id and group (any number): the best of several k-means runs.

    With fewer different points than groups, each point is a group of its own.
    """
    few = points.select(*config.features).distinct().limit(config.groups)
    if few.count() < config.groups:
        return points.select("user_id", F.xxhash64(*config.features).alias("group"))
    vectors = VectorAssembler(inputCols=list(config.features), outputCol="point").transform(points).select("user_id", "point")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)  # read in every step of every run

    def learn(run: int) -> KMeansModel:
        means = KMeans(featuresCol="point", predictionCol="group", k=config.groups, maxIter=config.steps, tol=1e-4)
        return means.setSeed(config.seed + run).fit(vectors)

    try:
        with ThreadPoolExecutor(config.runs) as pool:  # the steps are short, so the runs share the cluster
            runs = list(pool.map(learn, range(config.runs)))
    finally:
        vectors.unpersist()
    # A run that lost a group comes last.
    best = min(runs, key=lambda run: (-sum(n > 0 for n in run.summary.clusterSizes), run.summary.trainingCost))
    return best.transform(vectors).select("user_id", "group")


def numbered_by_size(groups: DataFrame) -> DataFrame:
    """user_id and segment, 1 for the largest group."""
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("users"))  # a few rows
    order = Window.orderBy(F.desc("users"), "group")
    numbers = sizes.select("group", F.row_number().over(order).cast("int").alias("segment"))
    return groups.join(F.broadcast(numbers), "group").select("user_id", "segment")


def segment_profiles(segments: DataFrame, features: DataFrame, config: SegmentationConfig = DEFAULT_SEGMENTATION) -> DataFrame:
    """Per segment its number of users and their mean features."""
    means = [F.avg(name).alias(name) for name in config.features]
    return segments.join(features, "user_id").groupBy("segment").agg(F.count(F.lit(1)).alias("users"), *means).orderBy("segment")
