"""Column expressions: rates, RFM scoring, calendar parts, raw-text parsing."""

from shoplens.functions.ids import display_id, seeded_fraction, seeded_hash
from shoplens.functions.rates import conversion_rate, interaction_score, money, money_to_double, percent
from shoplens.functions.rfm import (
    activity_status,
    combined_score,
    frequency_score,
    monetary_score,
    recency_days,
    recency_score,
    rfm_score_struct,
    rfm_segment,
)
from shoplens.functions.time import day_label, daypart, event_day, event_hour

__all__ = [
    "activity_status",
    "combined_score",
    "conversion_rate",
    "day_label",
    "daypart",
    "display_id",
    "event_day",
    "event_hour",
    "frequency_score",
    "interaction_score",
    "monetary_score",
    "money",
    "money_to_double",
    "percent",
    "recency_days",
    "recency_score",
    "rfm_score_struct",
    "rfm_segment",
    "seeded_fraction",
    "seeded_hash",
]
