"""Equal-width histograms and Gaussian density curves, computed on executors.

Both take a one-column DataFrame of values and return a small, dense table
(one row per bin or grid point). The value range and the sample statistics
are scalar subqueries: Spark evaluates each aggregate once and inlines the
number, so no value ever reaches the driver and no side is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond 40 bandwidths a Gaussian kernel term, exp(-u^2 / 2), is exactly 0.0
# in double precision (it underflows below exp(-745)), so those grid points
# are skipped without changing any sum.
KERNEL_REACH = 40.0


def _scalar(df: DataFrame, expr: Column) -> Column:
    return df.select(expr).scalar()


def histogram(values: DataFrame, column: str, bins: int, weight: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] of ``column``.

    Bin b covers [lo + b*w, lo + (b+1)*w) with w = (max - min) / bins; the
    last bin holds everything from its lower bound up to the maximum (in
    floating point its upper bound can round below the maximum), so the
    counts always sum to the number of values. Empty bins show 0. Constant input gives
    one bin with both bounds at that value; no input gives no rows. ``weight``
    names a column with the number of times that a row counts.
    Columns: bin int, bin_lo double, bin_hi double, count bigint.
    """
    spark = values.sparkSession
    x = F.col(column).cast("double")
    times = F.col(weight) if weight else F.lit(1)
    vals = values.select(x.alias("x"), times.alias("times")).filter(F.col("x").isNotNull())
    lo = _scalar(vals, F.min("x"))
    hi = _scalar(vals, F.max("x"))
    n = _scalar(vals, F.count(F.lit(1)))
    width = (hi - lo) / F.lit(bins)
    constant = hi == lo

    guess = F.floor((F.col("x") - lo) / width)
    # Correct the floor so the bin agrees with its stated bounds exactly.
    fixed = (
        F.when(F.col("x") < lo + guess * width, guess - 1)
        .when(F.col("x") >= lo + (guess + 1) * width, guess + 1)
        .otherwise(guess)
    )
    clamped = F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed))
    bin_of = F.when(constant, F.lit(0)).otherwise(clamped).cast("int")
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.sum("times").alias("count"))

    grid = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .filter((n > 0) & (~constant | (F.col("bin") == 0)))
    )
    b = F.col("bin")
    return (
        grid.join(counts, "bin", "left")
        .select(
            b,
            F.when(constant, lo).otherwise(lo + b * width).alias("bin_lo"),
            F.when(constant, hi).otherwise(lo + (b + 1) * width).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def density_curve(values: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density estimate of ``column`` on an even grid.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation; grid
    point j sits at min + j * (max - min) / (points - 1). density(x) =
    sum_i exp(-((x - x_i)/h)^2 / 2) / (n h sqrt(2 pi)). Fewer than two
    values or zero spread gives no rows.

    Values are first reduced to (value, multiplicity); each distinct value
    then adds to the grid points within reach of its kernel, so the work is
    bounded by distinct values times grid points and shrinks as h does.
    Columns: point int, x double, density double.
    """
    spark = values.sparkSession
    vals = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = _scalar(vals, F.count(F.lit(1)))
    s = _scalar(vals, F.stddev_samp("v"))
    lo = _scalar(vals, F.min("v"))
    hi = _scalar(vals, F.max("v"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(points - 1)
    usable = (n >= 2) & (s > 0)

    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("mult")).filter(usable)
    reach = F.lit(KERNEL_REACH) * h
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - lo) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + reach - lo) / step)).cast("int")
    touched = (
        counted.select("v", "mult", first.alias("j0"), last.alias("j1"))
        .filter(F.col("j0") <= F.col("j1"))
        .select("v", "mult", F.explode(F.sequence("j0", "j1")).alias("point"))
    )
    u = (lo + F.col("point") * step - F.col("v")) / h
    sums = touched.groupBy("point").agg(F.sum(F.col("mult") * F.exp(-0.5 * u * u)).alias("kernel_sum"))

    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).filter(usable)
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return (
        grid.join(sums, "point", "left")
        .select(
            "point",
            (lo + F.col("point") * step).alias("x"),
            (F.coalesce(F.col("kernel_sum"), F.lit(0.0)) / norm).alias("density"),
        )
        .orderBy("point")
    )
