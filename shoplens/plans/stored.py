"""Reports over the stored user feature table (the nested layout)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.rates import money
from shoplens.operators.distributions import density_curve, histogram
from shoplens.operators.nested import flatten
from shoplens.plans.users import user_segment_view


def segment_or_unknown() -> Column:
    """The stored RFM segment, or 'Unknown' when it or a record above is NULL."""
    return F.coalesce(F.col("rfm_metrics.rfm_score.segment"), F.lit("Unknown"))


def flatten_user_features(users: DataFrame) -> DataFrame:
    """One column per leaf field, named by its path; maps stay maps."""
    return flatten(users)


def segment_status_matrix(users: DataFrame) -> DataFrame:
    """Users and total spending per (RFM segment, activity status).

    A NULL status is its own group; spending sums non-NULL values exactly,
    0 when there are none.
    """
    view = user_segment_view(users)
    return view.groupBy("rfm_segment", "activity_status").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(money(F.col("total_spent"))).cast("double"), F.lit(0.0)).alias("total_spent"),
    )


def activity_status_share(users: DataFrame) -> DataFrame:
    """Users and percent (one decimal, halves to even) per activity status.

    Users without a status are left out of both the groups and the total.
    The total is a scalar subquery over the same rows.
    """
    status = users.select(F.col("rfm_metrics.activity_status").alias("activity_status")).filter(
        F.col("activity_status").isNotNull()
    )
    total = status.select(F.count(F.lit(1))).scalar()
    counts = status.groupBy("activity_status").agg(F.count(F.lit(1)).alias("users"))
    pct = F.rint(F.col("users").cast("double") / total * 100 * 10) / 10
    return counts.withColumn("pct", pct).orderBy(F.desc("users"), F.asc("activity_status"))


def rfm_segment_counts(users: DataFrame) -> DataFrame:
    """Users per RFM segment ('Unknown' when missing), largest first."""
    counts = users.groupBy(segment_or_unknown().alias("segment")).agg(F.count(F.lit(1)).alias("users"))
    return counts.orderBy(F.desc("users"), F.asc("segment"))


def spend_values(users: DataFrame) -> DataFrame:
    return users.select(F.col("basic_metrics.total_spent").alias("total_spent"))


def spend_histogram(users: DataFrame, bins: int = 20) -> DataFrame:
    """Distribution of total spending in equal-width bins, zeros included."""
    return histogram(spend_values(users), "total_spent", bins)


def spend_density_curve(users: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian density curve of total spending on an even grid."""
    return density_curve(spend_values(users), "total_spent", points)
