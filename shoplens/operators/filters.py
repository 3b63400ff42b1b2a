"""Row filters over the event log.

All are plain predicates, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and prunes row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import UNKNOWN


def ntz(value: dt.datetime) -> Column:
    """A typed ``TIMESTAMP_NTZ`` literal, comparable with event_time as is."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


PARTITION_DATE = "event_date"


def _date_bound(events: DataFrame, op: str, value: dt.datetime) -> Column:
    """The event-date bound implied by a time bound, when the table is
    partitioned by event date; it lets Spark prune whole partitions."""
    if PARTITION_DATE not in events.columns:
        return F.lit(True)
    day = F.lit(value.date())
    return F.col(PARTITION_DATE) >= day if op == ">=" else F.col(PARTITION_DATE) <= day


def since(events: DataFrame, cutoff: dt.datetime, column: str = "event_time") -> DataFrame:
    """Keep events at or after ``cutoff``."""
    return events.filter((F.col(column) >= ntz(cutoff)) & _date_bound(events, ">=", cutoff))


def between_times(events: DataFrame, start: dt.datetime, end: dt.datetime, column: str = "event_time") -> DataFrame:
    """Keep events with ``start <= time <= end`` (both ends included)."""
    in_range = (F.col(column) >= ntz(start)) & (F.col(column) <= ntz(end))
    return events.filter(in_range & _date_bound(events, ">=", start) & _date_bound(events, "<=", end))


def of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Keep one event type, matched exactly."""
    return events.filter(F.col("event_type") == F.lit(event_type))


def known(events: DataFrame, column: str, sentinel: str = UNKNOWN) -> DataFrame:
    """Drop rows whose ``column`` is NULL or the placeholder text."""
    return events.filter(F.col(column) != F.lit(sentinel))


def price_range(events: DataFrame, lo: float = 0.0, hi: float = 1000.0) -> DataFrame:
    """Keep ``lo < price < hi``; both bounds strict, NULL prices dropped."""
    return events.filter((F.col("price") > F.lit(lo)) & (F.col("price") < F.lit(hi)))


def is_type(event_type: str) -> Column:
    """Predicate for one exact event type, for conditional aggregates."""
    return F.col("event_type") == F.lit(event_type)


def events_together(events: DataFrame) -> DataFrame:
    """The same events, with identical ones in one partition.

    For finding copies among rows that are nearly all different. Grouping the log
    by every column would first hold each input split's rows in memory, to merge
    its few copies; dealt out before, a task holds only its shuffle partition.
    """
    return events.repartition("event_time", "user_id", "product_id")
