"""Recency, frequency and monetary scoring as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.config import (
    ACTIVE_DAYS,
    FREQUENCY_THRESHOLDS,
    MONETARY_THRESHOLDS,
    RECENCY_DAYS_THRESHOLDS,
    SEGMENTS,
)

MICROS_PER_DAY = 86_400_000_000


def recency_days(last: Column, as_of: dt.datetime, null_days: int | None = None) -> Column:
    """Whole days from ``last`` to ``as_of``, floored.

    An event later on the ``as_of`` day gives -1. ``null_days`` replaces a
    NULL ``last`` when given.
    """
    micros = F.timestamp_diff("MICROSECOND", last, F.lit(as_of).cast("timestamp_ntz"))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
    return days if null_days is None else F.coalesce(days, F.lit(null_days).cast("bigint"))


def activity_status(recency: Column, active_days: int = ACTIVE_DAYS) -> Column:
    """``active`` within ``active_days`` days, ``lapsed`` beyond, ``inactive`` if unknown."""
    return (
        F.when(recency.isNull(), F.lit("inactive"))
        .when(recency <= active_days, F.lit("active"))
        .otherwise(F.lit("lapsed"))
    )


def _descending_score(value: Column, thresholds: tuple, at_most: bool) -> Column:
    """Score 5, 4, 3, 2 for the first threshold met, else 1."""
    expr = None
    for score, limit in zip((5, 4, 3, 2), thresholds):
        cond = value <= limit if at_most else value >= limit
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")


def recency_score(recency: Column) -> Column:
    """5 when recency <= 7 days, 4 <= 14, 3 <= 30, 2 <= 90, else 1."""
    return _descending_score(recency, RECENCY_DAYS_THRESHOLDS, at_most=True)


def frequency_score(frequency: Column) -> Column:
    """5 when frequency >= 10 purchase days, 4 >= 5, 3 >= 3, 2 >= 1, else 1."""
    return _descending_score(frequency, FREQUENCY_THRESHOLDS, at_most=False)


def monetary_score(monetary: Column) -> Column:
    """5 when monetary >= 1000, 4 >= 500, 3 >= 250, 2 >= 100, else 1."""
    return _descending_score(monetary, MONETARY_THRESHOLDS, at_most=False)


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """The first matching segment rule, in the order of ``SEGMENTS``."""
    champions, loyal, recent, promising, at_risk, attention, lost, others = SEGMENTS
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(champions))
        .when((r >= 3) & (f >= 3) & (m >= 3), F.lit(loyal))
        .when(r >= 4, F.lit(recent))
        .when(r >= 3, F.lit(promising))
        .when((r <= 2) & (f >= 3) & (m >= 3), F.lit(at_risk))
        .when((r <= 2) & (f >= 2) & (m >= 2), F.lit(attention))
        .when((r == 1) & (f == 1) & (m <= 2), F.lit(lost))
        .otherwise(F.lit(others))
    )


def combined_score(r: Column, f: Column, m: Column) -> Column:
    """The three scores as one three-digit number: ``100 r + 10 f + m``."""
    return (r * 100 + f * 10 + m).cast("int")


def rfm_score_struct(recency: Column, frequency: Column, monetary: Column) -> Column:
    """The nested ``rfm_score`` record: three scores, combined and segment."""
    r, f, m = recency_score(recency), frequency_score(frequency), monetary_score(monetary)
    return F.struct(
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        combined_score(r, f, m).alias("combined"),
        rfm_segment(r, f, m).alias("segment"),
    )
