"""Helpers shared by the corpus operators: staged tables and numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.session import run_folder

# White space that separates words: the space and the controls 0x09 to 0x0D,
# which is also what bytes.split() splits on.
WORD_GAP = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then start from the written rows: nothing upstream is computed
    twice, and a lost executor costs a re-read, not a recomputation. ``by`` names
    the last column if later steps each read the rows of one of its values.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    rows = df.hint("rebalance", by) if by else df
    rows.write.option("compression", "zstd").parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: Sequence[str], keys: Sequence[str], name: str, buckets: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group may hold a large share of all rows, so its rows are dealt over
    ``buckets`` by a hash of ``keys``; each bucket is numbered on its own and
    shifted by the sizes of the buckets before it. ``df`` is read twice, so it
    should be a staged table. Rows equal in all ``keys`` share a bucket.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(*group, "_bucket").count()
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*keys)
    return (
        dealt.join(shifts, [*group, "_bucket"])
        .withColumn(name, F.col("_shift") + F.row_number().over(within) - 1)
        .drop("_bucket", "_shift")
    )
