"""Per-group window operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rates import percent


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, output: str) -> DataFrame:
    """Each row's percent of its group's total ``value`` (0 for a zero total).

    Meant for already aggregated rows (for example one row per user and
    category), so a window partition holds one group's few rows, not its
    events.
    """
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(output, percent(F.col(value), total))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (put the newest first).

    Spark plans the filter on ``row_number() == 1`` with a per-partition
    group limit before the shuffle, so only one row per key and task moves.
    """
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")
