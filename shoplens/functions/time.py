"""Calendar helpers over UTC wall-clock event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.config import AFTERNOON_HOURS, EVENING_HOURS, MORNING_HOURS


def event_day(t: Column) -> Column:
    """Calendar date of an event time."""
    return F.to_date(t)


def event_hour(t: Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(t).cast("int")


def day_label(t: Column) -> Column:
    """``YYYY-MM-DD`` text of an event time."""
    return F.date_format(t, "yyyy-MM-dd")


def daypart(hour: Column) -> Column:
    """``morning`` 5-11, ``afternoon`` 12-16, ``evening`` 17-21, else ``night``."""
    return (
        F.when(hour.between(*MORNING_HOURS), F.lit("morning"))
        .when(hour.between(*AFTERNOON_HOURS), F.lit("afternoon"))
        .when(hour.between(*EVENING_HOURS), F.lit("evening"))
        .otherwise(F.lit("night"))
    )
