"""Top-k rankings, id pages and bounded report inputs.

Each ranking breaks ties on its key, ascending, so the result is unique.
``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those k rows per task meet in one place, so the
work is distributed and the single-task part stays bounded by k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order.

    ``order`` must end with a unique key so ties resolve deterministically.
    The numbering window sees only the k kept rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))


def key_page(df: DataFrame, key: str, page_size: int, page: int = 0, position_column: str = "position") -> DataFrame:
    """One page of the distinct values of ``key`` in ascending order.

    Rows are the ids ranked ``page * page_size + 1`` to
    ``(page + 1) * page_size``, with their 1-based rank. Pages are disjoint and
    together cover every id once; a page past the end is empty.
    """
    start = page * page_size
    ids = df.select(key).filter(F.col(key).isNotNull()).distinct()
    page_ids = ids.orderBy(key).offset(start).limit(page_size)
    position = F.row_number().over(Window.orderBy(key)) + F.lit(start)
    return page_ids.select(position.cast("bigint").alias(position_column), key)


def smallest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct values of ``key`` (all of them if fewer)."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)


def cap_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """At most ``n`` rows of ``df``: the first by ``order``, or any when unordered.

    A cap bounds the input of a single-machine consumer such as a chart;
    use it only where the bound is the point of the report.
    """
    return (df.orderBy(*order) if order else df).limit(n)


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str, path: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    Rows are dealt by ranges of (group, order) and written to ``path`` with their
    place; each range counts on from those before it. So no task has to see a
    whole group, however large it is.
    """
    placed = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = placed.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    ranges = placed.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    shifts = ranges.select(*group, "_part", shift.alias("_shift"))
    return placed.join(shifts, [*group, "_part"]).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
