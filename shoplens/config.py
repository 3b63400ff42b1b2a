"""Business constants and run parameters.

All thresholds live here so a job can be re-parameterised without touching
plan code. Defaults are the standard parameters for the Oct-Nov 2019 shop
log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Canonical event types; matching is exact (case and spaces count).
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"

# Placeholder text used by the shop export for a missing category or brand.
UNKNOWN = "unknown"

# Recency score thresholds in days, tested from score 5 downwards (<=).
RECENCY_DAYS_THRESHOLDS = (7, 14, 30, 90)
# Frequency score thresholds in distinct purchase days, from score 5 down (>=).
FREQUENCY_THRESHOLDS = (10, 5, 3, 1)
# Monetary score thresholds in currency units, from score 5 down (>=).
MONETARY_THRESHOLDS = (1000, 500, 250, 100)

# RFM segment names in rule order; the first matching rule wins.
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Recent Customers",
    "Promising",
    "At Risk",
    "Needs Attention",
    "Lost",
    "Others",
)

# Dayparts by UTC hour: morning 5-11, afternoon 12-16, evening 17-21,
# night 22-23 and 0-4.
DAYPARTS = ("morning", "afternoon", "evening", "night")
MORNING_HOURS = (5, 11)
AFTERNOON_HOURS = (12, 16)
EVENING_HOURS = (17, 21)

# Engagement weights for views, carts and purchases.
INTERACTION_WEIGHTS = (1, 3, 5)

# Users with recency at or below this many days are "active".
ACTIVE_DAYS = 30

# Exact money arithmetic: prices are summed as decimals, then cast to double.
MONEY_DECIMAL = "decimal(24,6)"

# Model features, in order.
MODEL_FEATURES = (
    "total_events",
    "view_count",
    "cart_count",
    "purchase_count",
    "total_spent",
    "unique_products_interacted",
    "cart_conversion_rate",
    "purchase_conversion_rate",
    "recency",
    "frequency",
    "monetary",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters of a feature build.

    cutoff: events strictly before it are ignored by every feature builder.
    as_of: the reference instant recency is measured to (midnight).
    recency_basis: "any_event" measures recency from the latest event of any
    type (the default); "purchase" from the latest purchase, so a
    user who never bought gets recency 999 and status "inactive".
    """

    cutoff: dt.datetime = dt.datetime(2019, 10, 1)
    as_of: dt.datetime = dt.datetime(2019, 11, 30)
    weights: tuple[int, int, int] = INTERACTION_WEIGHTS
    active_days: int = ACTIVE_DAYS
    recency_basis: str = "any_event"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the exploratory reports over the whole log."""

    top_categories: int = 20
    top_brands: int = 15
    top_converting: int = 15
    category_min_views: int = 1000
    events_per_user_below: int = 500
    price_lo: float = 0.0
    price_hi: float = 1000.0
    price_bins: int = 20
    price_cap_rows: int = 1_000_000


@dataclass(frozen=True)
class ProductReportConfig:
    """Parameters of the product feature reports."""

    top_viewed: int = 10
    top_cart_rate: int = 10
    cart_rate_min_views: int = 100
    largest_categories: int = 8


@dataclass(frozen=True)
class ModelConfig:
    """Parameters of the purchase model.

    The forest defaults: 100 trees, seed 42, balanced class weights and a
    75/25 hash split. ``max_depth`` and
    ``max_bins`` are explicit because Spark's forest bins features and bounds
    depth. A larger ``max_memory_mb`` lets each pass over the data split more
    nodes at once; training rows are dealt into partitions of about
    ``partition_rows``, whatever the cluster, because their places decide the
    trees' samples; ``cache_node_ids`` keeps each row's node per tree (and
    checkpoints it periodically) instead of re-walking the trees every pass.
    With ``seed_single_class``, labels that are all alike get a seeded
    ``seed_fraction`` of positives, so that a model can be trained at all.
    """

    label_days: int = 7
    seed: int = 42
    test_fraction: float = 0.25
    num_trees: int = 100
    max_depth: int = 12
    partition_rows: int = 100_000
    least_partitions: int = 8
    max_bins: int = 64
    feature_subset: str = "sqrt"
    top_k: int = 10
    seed_single_class: bool = False
    seed_fraction: float = 0.1
    max_memory_mb: int = 1024
    cache_node_ids: bool = True
    features: tuple[str, ...] = field(default=MODEL_FEATURES)


@dataclass(frozen=True)
class RecommendationConfig:
    """Parameters of the product recommendations.

    Only events from the feature cutoff up to ``until`` count. ``rank`` is the
    length of the learned vectors, ``confidence`` how much more an observed
    preference weighs than the lack of one.
    """

    until: dt.datetime = dt.datetime(2019, 11, 23)
    products: int = 10
    rank: int = 16
    iterations: int = 10
    regularisation: float = 0.05
    confidence: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class SegmentationConfig:
    """Parameters of the learned user segments: the best of ``runs`` is kept."""

    groups: int = 8
    features: tuple[str, ...] = (
        "view_count",
        "cart_count",
        "purchase_count",
        "unique_products_interacted",
        "frequency",
        "monetary",
        "recency",
    )
    as_they_are: tuple[str, ...] = ("recency",)
    runs: int = 8
    steps: int = 100
    seed: int = 42


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_SEGMENTATION = SegmentationConfig()
DEFAULT_RECOMMENDATIONS = RecommendationConfig()
DEFAULT_REPORTS = ReportConfig()
DEFAULT_PRODUCT_REPORTS = ProductReportConfig()
DEFAULT_MODEL = ModelConfig()

# Fixed anchor for a label window that does not leak into the features.
FIXED_ANCHOR = dt.datetime(2019, 11, 23)
