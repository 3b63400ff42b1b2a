"""Exploratory reports over the whole event log.

Every report is a small DataFrame. Distinct-user stage counts are computed
from one per-user (or per day and user) flag aggregate instead of several
``count(DISTINCT ...)`` expressions, which would replicate every event once
per distinct column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import CART, DEFAULT_REPORTS, PURCHASE, VIEW, ReportConfig
from shoplens.functions.rates import conversion_rate
from shoplens.functions.time import event_day, event_hour
from shoplens.operators.distributions import histogram
from shoplens.operators.filters import events_together, is_type, known, of_type, price_range
from shoplens.operators.ranking import cap_rows, top_k
from shoplens.schema import EVENT_COLUMNS
from shoplens.session import side_by_side
from shoplens.sources.store import written

STAGES = (("View", VIEW), ("Cart", CART), ("Purchase", PURCHASE))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def event_count(events: DataFrame, condition: Column | None = None) -> Column:
    """Number of events, all or those that meet a condition.

    ``events`` may be the log or a summary of it, whose rows stand for several
    events each and say so in the column ``events``.
    """
    times = F.col("events") if "events" in events.columns else F.lit(1)
    return F.sum(times if condition is None else F.when(condition, times).otherwise(0)).cast("bigint")


def log_summaries(events: DataFrame) -> dict[str, DataFrame]:
    """Small tables that stand for the log in the reports, one read of it each.

    ``times``: events per hour and type; ``attributes``: per category, brand and
    type; ``prices``: per price. The reports take them in place of the log.
    """
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("event_time")
    groups = {"times": [hour, "event_type"], "attributes": ["category_code", "brand", "event_type"], "prices": ["price"]}
    return {name: events.groupBy(*keys).agg(F.count(F.lit(1)).alias("events")) for name, keys in groups.items()}


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Events per exact event_type, largest first, ties by type."""
    counts = events.groupBy("event_type").agg(event_count(events).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("event_type"))


def user_stage_flags(events: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per key: whether the user viewed, carted and purchased (1 or 0)."""
    flags = [F.max(is_type(t).cast("int")).alias(f"did_{t}") for _, t in STAGES]
    return events.groupBy(*keys).agg(*flags)


def funnel_totals(flags: DataFrame) -> DataFrame:
    """One row: distinct users per stage from per-user flags."""
    return flags.agg(*[F.coalesce(F.sum(f"did_{t}"), F.lit(0)).cast("bigint").alias(t) for _, t in STAGES])


def user_event_summary(events: DataFrame) -> DataFrame:
    """Per user: event count and the view, cart and purchase flags.

    One aggregate that the funnel, abandonment and activity reports all read,
    so a report run shuffles the log by user once instead of three times.
    """
    flags = [F.max(is_type(t).cast("int")).alias(f"did_{t}") for _, t in STAGES]
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"), *flags)


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """The stage rows of the user funnel from per-user flags."""
    totals = funnel_totals(flags)
    rows = ", ".join(f"{i}, '{label}', {t}" for i, (label, t) in enumerate(STAGES))
    stacked = totals.select(F.expr(f"stack({len(STAGES)}, {rows}) as (ord, stage, users)"))
    return stacked.orderBy("ord").select("stage", F.col("users").cast("bigint").alias("users"))


def abandonment_from_flags(flags: DataFrame) -> DataFrame:
    """Carting users, purchasing users and their difference from per-user flags."""
    totals = funnel_totals(flags)
    return totals.select(
        F.col(CART).alias("carts"),
        F.col(PURCHASE).alias("purchases"),
        (F.col(CART) - F.col(PURCHASE)).alias("abandoned"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per funnel stage, View, Cart, Purchase in that order.

    Stages are independent counts; a later stage may be larger.
    """
    return funnel_from_flags(user_stage_flags(events))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Distinct carting users, distinct purchasing users and their difference.

    The difference is of counts, not sets: it can be negative.
    """
    return abandonment_from_flags(user_stage_flags(events))


def session_funnel(events: DataFrame) -> DataFrame:
    """Funnel over visits: sessions with a view, a cart and a purchase.

    One row per stage (View, Cart, Purchase) with the number of distinct
    non-NULL user_session values holding that event type, and that number
    as a share of all sessions. Stages are independent, as in the user
    funnel.
    """
    flags = user_stage_flags(events.filter(F.col("user_session").isNotNull()), ("user_session",))
    totals = flags.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.coalesce(F.sum(f"did_{t}"), F.lit(0)).cast("bigint").alias(t) for _, t in STAGES],
    )
    rows = ", ".join(f"{i}, '{label}', {t}" for i, (label, t) in enumerate(STAGES))
    stacked = totals.select("_all", F.expr(f"stack({len(STAGES)}, {rows}) as (ord, stage, sessions)"))
    share = F.when(F.col("_all") > 0, F.col("sessions") / F.col("_all")).otherwise(F.lit(0.0))
    return stacked.orderBy("ord").select("stage", F.col("sessions").cast("bigint").alias("sessions"),
                                         share.alias("share"))


def daily_purchase_funnel(events: DataFrame) -> DataFrame:
    """Per calendar day, distinct viewers, carters and purchasers that day."""
    flags = user_stage_flags(events.withColumn("day", event_day(F.col("event_time"))), ("day", "user_id"))
    per_day = flags.groupBy("day").agg(
        *[F.sum(f"did_{t}").cast("bigint").alias(name) for (_, t), name in
          zip(STAGES, ("viewers", "carters", "purchasers"))]
    )
    return per_day.orderBy("day")


def daily_event_volume(events: DataFrame) -> DataFrame:
    """Events per calendar day, in date order; empty days are absent."""
    return (
        events.groupBy(event_day(F.col("event_time")).alias("day"))
        .agg(event_count(events).alias("events"))
        .orderBy("day")
    )


def hourly_event_trend(events: DataFrame, dense: bool = True) -> DataFrame:
    """Events per UTC hour of day; with ``dense`` all 24 hours (0 when none),
    otherwise only the hours that have events."""
    counts = events.groupBy(event_hour(F.col("event_time")).alias("hour")).agg(event_count(events).alias("events"))
    if not dense:
        return counts.orderBy("hour")
    hours = events.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(counts, "hour", "left")
        .select("hour", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))
        .orderBy("hour")
    )


def price_histogram(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Equal-width histogram of prices strictly inside (price_lo, price_hi)."""
    prices = price_range(events, config.price_lo, config.price_hi)
    return histogram(prices, "price", config.price_bins, "events" if "events" in events.columns else None)


def capped_price_rows(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """At most ``price_cap_rows`` prices strictly inside the price range.

    Which rows are kept beyond the cap is left open: the cap bounds the input
    of a chart, not a ranking.
    """
    prices = price_range(events, config.price_lo, config.price_hi).select("price")
    return cap_rows(prices, config.price_cap_rows)


def events_per_user(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Event count per user, for users with fewer than ``events_per_user_below``."""
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.filter(F.col("event_count") < config.events_per_user_below)


def activity_from_counts(per_user: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Users per event count, among users below ``events_per_user_below``,
    from a table with one ``event_count`` per user."""
    lighter = per_user.filter(F.col("event_count") < config.events_per_user_below)
    return lighter.groupBy("event_count").agg(F.count(F.lit(1)).alias("users")).orderBy("event_count")


def user_activity_distribution(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """How many users have each event count, among the lighter users."""
    return activity_from_counts(events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count")), config)


def category_conversion(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Views, purchases and purchase-per-view rate per known category code
    with more than ``category_min_views`` views."""
    per_code = known(events, "category_code").groupBy("category_code").agg(
        event_count(events, is_type(VIEW)).alias("views"), event_count(events, is_type(PURCHASE)).alias("purchases")
    )
    return per_code.filter(F.col("views") > config.category_min_views).withColumn(
        "conversion_rate", F.col("purchases").cast("double") / F.col("views")
    )


def brand_conversion(events: DataFrame) -> DataFrame:
    """Views, carts, purchases and purchase-per-view rate per known brand."""
    per_brand = known(events, "brand").groupBy("brand").agg(
        _count_if(is_type(VIEW)).alias("views"),
        _count_if(is_type(CART)).alias("carts"),
        _count_if(is_type(PURCHASE)).alias("purchases"),
    )
    return per_brand.withColumn("conversion_rate", conversion_rate(F.col("purchases"), F.col("views")))


def top_categories(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Known categories with the most events of any type."""
    per_code = known(events, "category_code").groupBy("category_code").agg(
        event_count(events).alias("transaction_count")
    )
    ranked = top_k(per_code, config.top_categories, [F.desc("transaction_count"), F.asc("category_code")])
    return ranked.select("rank", "category_code", "transaction_count")


def top_brands(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Known brands with the most purchase events."""
    per_brand = known(of_type(events, PURCHASE), "brand").groupBy("brand").agg(
        event_count(events).alias("purchase_count")
    )
    ranked = top_k(per_brand, config.top_brands, [F.desc("purchase_count"), F.asc("brand")])
    return ranked.select("rank", "brand", "purchase_count")


def top_converting_categories(events: DataFrame, config: ReportConfig = DEFAULT_REPORTS) -> DataFrame:
    """Categories above the view threshold with the highest conversion rate."""
    ranked = top_k(
        category_conversion(events, config),
        config.top_converting,
        [F.desc("conversion_rate"), F.asc("category_code")],
    )
    return ranked.select("rank", "category_code", "views", "purchases", "conversion_rate")


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, repeated rows and duplicated row groups.

    Rows are copies when equal in all nine columns, NULL equal to NULL;
    grouping by every column treats NULLs that way.
    """
    copies = events_together(events).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_day = copies.groupBy(event_day(F.col("event_time")).alias("event_date")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _count_if(F.col("copies") > 1).alias("duplicated_groups"),
    )
    return per_day.select(
        "event_date",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "duplicated_groups",
    ).orderBy("event_date")


def eda_report_plans(
    events: DataFrame, config: ReportConfig = DEFAULT_REPORTS, summaries: dict[str, DataFrame] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """The ten exploratory reports, each as a deferred plan.

    A report reads its table in ``summaries`` (``users`` as from
    ``user_event_summary``, the others as from ``log_summaries``) or, where that is
    missing, the log.
    """
    summaries = summaries or {}
    times, attributes, prices = (summaries.get(name, events) for name in ("times", "attributes", "prices"))
    if "users" in summaries:
        funnel = partial(funnel_from_flags, summaries["users"])
        abandonment = partial(abandonment_from_flags, summaries["users"])
        activity = partial(activity_from_counts, summaries["users"], config)
    else:
        funnel = partial(purchase_funnel, events)
        abandonment = partial(cart_abandonment, events)
        activity = partial(user_activity_distribution, events, config)
    return {
        "event_type_distribution": lambda: event_type_distribution(times),
        "top_categories": lambda: top_categories(attributes, config),
        "purchase_funnel": funnel,
        "daily_event_volume": lambda: daily_event_volume(times),
        "price_histogram": lambda: price_histogram(prices, config),
        "top_brands": lambda: top_brands(attributes, config),
        "user_activity_distribution": activity,
        "hourly_event_trend": lambda: hourly_event_trend(times),
        "top_converting_categories": lambda: top_converting_categories(attributes, config),
        "cart_abandonment": abandonment,
    }


def run_eda_reports(
    events: DataFrame, output_dir: str, config: ReportConfig = DEFAULT_REPORTS
) -> dict[str, DataFrame | None]:
    """Run every report into ``output_dir/<name>``, skipping any that fails.

    Four summaries are written once to ``output_dir/_summaries``, and all reports
    read these: the log itself is read four times. Each report is written as its
    own Parquet table, so a failure surfaces here (it is logged and the rest
    still run) and readers get the stored result. A failed report maps to None;
    where a summary fails, its reports read the log instead.
    """
    def stored(plan: Callable[[], DataFrame], name: str) -> Callable[[], DataFrame]:
        return lambda: written(plan(), f"{output_dir}/{name}")

    plans = {"users": user_event_summary(events), **log_summaries(events)}
    summaries = side_by_side({name: stored(lambda df=df: df, f"_summaries/{name}") for name, df in plans.items()})
    summaries = {name: df for name, df in summaries.items() if df is not None}
    return side_by_side({name: stored(plan, name) for name, plan in eda_report_plans(events, config, summaries).items()})


def eda_summary(results: dict[str, DataFrame | None]) -> DataFrame:
    """One row per report: its name, whether it ran, and its row count."""
    spark = SparkSession.active()
    rows = [(name, df is not None, df.count() if df is not None else None) for name, df in results.items()]
    return spark.createDataFrame(rows, "report string, succeeded boolean, rows bigint")
