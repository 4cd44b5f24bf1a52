"""Column expressions built from Spark's own functions, so they stay inside whole-stage codegen."""

from panelcast.functions.dates import (
    MONTH_NAMES,
    calendar_features,
    month_number,
    month_start_from_parts,
    months_between_starts,
    parse_month_first,
    period_from_label,
)
from panelcast.functions.keys import digits_to_long, key_from_geo_id
from panelcast.functions.metrics import abs_error, smape_term, squared_error

__all__ = [
    "MONTH_NAMES",
    "calendar_features",
    "month_number",
    "month_start_from_parts",
    "months_between_starts",
    "parse_month_first",
    "period_from_label",
    "digits_to_long",
    "key_from_geo_id",
    "abs_error",
    "smape_term",
    "squared_error",
]
