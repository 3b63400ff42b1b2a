"""What shoppers do over time: carts left behind, sales by category, returning
and active users, sessions and the way to a purchase.

Each plan first reduces the log to one small row per user and product, day, week
or session, so repeated rows and heavy users cost one map-side combined shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import CART, PURCHASE, UNKNOWN, VIEW
from shoplens.functions.rates import money, money_to_double
from shoplens.functions.time import event_day
from shoplens.operators.filters import is_type, of_type
from shoplens.operators.ranking import number_rows

REMOVE = "remove_from_cart"

# Seconds between the arrival-lag buckets: 0, one and ten minutes, one and six
# hours, one, two and three days.
LAG_BOUNDS = (0, 60, 600, 3600, 21600, 86400, 172800, 259200)

WEEKLY_DAYS, MONTHLY_DAYS = 7, 30


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def abandoned_cart_items(events: DataFrame) -> DataFrame:
    """Products in users' carts, neither bought nor removed since they were put there.

    A purchase or removal at the very time of the latest cart event clears the
    item too. The price is that of this cart event, the greatest if it has several.
    """
    t = F.col("event_time")
    acts = events.filter(F.col("event_type").isin(CART, PURCHASE, REMOVE))
    items = acts.groupBy("user_id", "product_id").agg(
        F.max(F.when(is_type(CART), F.struct("event_time", "price"))).alias("cart"),
        F.max(F.when(~is_type(CART), t)).alias("cleared"),
    )
    left = items.filter(F.col("cart").isNotNull() & (F.col("cleared").isNull() | (F.col("cleared") < F.col("cart.event_time"))))
    return left.select("user_id", "product_id", F.col("cart.event_time").alias("cart_time"), "cart.price")


def monthly_category_sales(events: DataFrame) -> DataFrame:
    """Sales per month at every level of the category path, all sales at level 0.

    Purchases are reduced to one row per month, category and user before they are
    spread over the levels, and to one per buyer before buyers are counted.
    """
    month = F.trunc("event_time", "month").alias("month")
    code = F.coalesce("category_code", F.lit(UNKNOWN)).alias("code")
    bought = of_type(events, PURCHASE).groupBy(month, code, "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(money(F.col("price"))).alias("revenue"))
    parts = F.split("code", r"\.")
    level = F.explode(F.sequence(F.lit(0), F.size(parts))).alias("level")
    spread = bought.select("*", level).withColumn("category_path", F.array_join(F.slice(parts, F.lit(1), F.col("level")), "."))
    buyers = spread.groupBy("month", "level", "category_path", "user_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    sales = buyers.groupBy("month", "level", "category_path").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        money_to_double(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("buyers"),
    )
    all_sales = F.max(F.when(F.col("level") == 0, F.col("revenue"))).over(Window.partitionBy("month"))
    share = F.when(all_sales != 0, F.col("revenue") / all_sales).otherwise(0.0)
    return sales.withColumn("revenue_share", share).orderBy("month", "level", "category_path")


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week."""
    week = F.to_date(F.date_trunc("week", "event_time"))
    users = events.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))  # at most one entry per week of the log
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    after = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    counts = active.groupBy("cohort_week", after).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its own week.
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week", "weeks_after", size.alias("cohort_users"), "active_users", (F.col("active_users") / size).alias("retention")
    ).orderBy("cohort_week", "weeks_after")


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Distinct users of each day, of the week and of the 30 days ending with it.

    A user counts from an active day until the window's length has passed or
    their next active day takes over. Each active day therefore adds one user at
    its start and takes one off at its end, and running sums give the counts.
    """
    days = events.select("user_id", event_day(F.col("event_time")).alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))  # at most one row per day of the log
    days = days.withColumn("next", nxt)

    spans = {"daily_users": 1, "weekly_users": WEEKLY_DAYS, "monthly_users": MONTHLY_DAYS}

    def change(day: Column, **by: int) -> Column:
        return F.struct(day.alias("event_date"), *[F.lit(by.get(span, 0)).alias(span) for span in spans])

    starts = change(F.col("day"), **dict.fromkeys(spans, 1))
    ends = [change(F.least(F.date_add("day", length), "next"), **{span: -1}) for span, length in spans.items()]
    totals = days.select(F.inline(F.array(starts, *ends))).groupBy("event_date").agg(*[F.sum(span).alias(span) for span in spans])
    first, last = (days.select(f("day")).scalar() for f in (F.min, F.max))
    calendar = events.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("event_date"))
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    counts = calendar.join(totals, "event_date", "left").select(
        "event_date", *[F.coalesce(F.sum(span).over(running), F.lit(0)).cast("bigint").alias(span) for span in spans])
    share = F.when(F.col("monthly_users") > 0, F.col("daily_users") / F.col("monthly_users")).otherwise(0.0)
    return counts.withColumn("stickiness", share).orderBy("event_date")


def late_event_report(arrivals: DataFrame) -> DataFrame:
    """Events per arrival lag, and the share that a watermark of that lag keeps.

    Bucket 0 holds negative lags (a clock behind), the last one events without an
    arrival time.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("arrived_at"))
    missing = len(LAG_BOUNDS) + 1
    bucket = F.when(lag.isNull(), missing).otherwise(sum((lag >= b * 1_000_000).cast("int") for b in LAG_BOUNDS))
    counts = arrivals.groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    grid = arrivals.sparkSession.createDataFrame(
        [(i, lo, hi) for i, (lo, hi) in enumerate(zip((None, *LAG_BOUNDS), (*LAG_BOUNDS, None)))] + [(missing, None, None)],
        "bucket int, from_seconds bigint, below_seconds bigint")
    rows = grid.join(counts, "bucket", "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
    arrived = F.when(F.col("bucket") < missing, F.col("events"))
    everything = Window.partitionBy(F.lit(0))  # ten rows
    share = F.sum(arrived).over(everything.orderBy("bucket")) / F.sum(arrived).over(everything)
    share = F.when((F.col("bucket") < missing) & (F.sum(arrived).over(everything) > 0), share)
    return rows.withColumn("within_share", share).orderBy("bucket")


def purchase_journeys(events: DataFrame) -> DataFrame:
    """For every purchase, what the user did with the product since the last one.

    Only events of pairs with a purchase are kept; they are grouped by the first
    purchase at or after them.
    """
    keys = ["user_id", "product_id"]
    acts = events.select(*keys, "event_time", "event_type", "user_session").distinct()
    acts = acts.join(of_type(events, PURCHASE).select(*keys).distinct(), keys, "left_semi")
    onwards = Window.partitionBy(*keys).orderBy("event_time").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    acts = acts.withColumn("purchased_at", F.min(F.when(is_type(PURCHASE), F.col("event_time"))).over(onwards))
    viewed = F.when(is_type(VIEW), F.col("event_time"))
    journeys = acts.filter(F.col("purchased_at").isNotNull()).groupBy(*keys, "purchased_at").agg(
        F.min(viewed).alias("first_viewed_at"),
        F.count_distinct(viewed).alias("views"),
        F.count_distinct("user_session").alias("sessions"),
    )
    return journeys.withColumn("seconds_to_purchase", F.timestamp_diff("SECOND", F.col("first_viewed_at"), F.col("purchased_at")))


def session_features(events: DataFrame, now: dt.datetime, work: str) -> DataFrame:
    """One row per user and session: length, counts, spending and first product.

    A session's measures roll up from one row per product in it. Sessions are
    numbered per user by their start; ``work`` is a folder for that step.
    """
    keys = ["user_id", "user_session"]
    t = F.col("event_time")
    products = events.filter(F.col("user_session").isNotNull()).groupBy(*keys, "product_id").agg(
        F.min(t).alias("first"), F.max(t).alias("last"),
        *[_count_if(is_type(kind)).alias(f"{kind}_count") for kind in (VIEW, CART, PURCHASE)],
        F.sum(F.when(is_type(PURCHASE), money(F.col("price")))).alias("spend"),
    )
    sessions = products.groupBy(*keys).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        *[F.sum(f"{kind}_count").cast("bigint").alias(f"{kind}_count") for kind in (VIEW, CART, PURCHASE)],
        F.count(F.lit(1)).alias("unique_products"),
        money_to_double(F.sum("spend")).alias("total_spent"),
        F.min(F.struct("first", "product_id"))["product_id"].alias("entry_product_id"),
    )
    numbered = number_rows(sessions, ["user_id"], ["started_at", "user_session"], "session_no", work)
    return numbered.select(
        *keys, (F.col("session_no") + 1).alias("session_no"), *[c for c in sessions.columns if c not in keys],
        F.lit(now).cast("timestamp_ntz").alias("last_updated"))
