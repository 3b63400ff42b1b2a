"""Relational building blocks: filters, rankings, windows, distributions."""
from shoplens.operators.distributions import density_curve, histogram
from shoplens.operators.filters import between_times, is_type, known, ntz, of_type, price_range, since
from shoplens.operators.nested import flatten, flatten_columns
from shoplens.operators.ranking import cap_rows, key_page, number_rows, smallest_keys, top_k
from shoplens.operators.windows import latest_per_key, share_of_total

__all__ = [
    "between_times",
    "cap_rows",
    "density_curve",
    "flatten",
    "flatten_columns",
    "histogram",
    "is_type",
    "key_page",
    "known",
    "latest_per_key",
    "ntz",
    "number_rows",
    "of_type",
    "price_range",
    "share_of_total",
    "since",
    "smallest_keys",
    "top_k",
]
