"""Column expressions shared by the reports; all are built-in Spark expressions."""

from courierlens.functions.columns import (
    brand_of,
    is_blank,
    is_digits,
    lower_in,
    parse_id,
    score_band,
    sla_status,
    resolution_status,
    assign_owner,
    first_of_month,
    seconds_between,
    hour_start,
    map_values,
)
from courierlens.functions.weeks import sunday_of, sunday_week_number, calendar_week_label, week_year_label

__all__ = [
    "brand_of",
    "is_blank",
    "is_digits",
    "lower_in",
    "parse_id",
    "score_band",
    "sla_status",
    "resolution_status",
    "assign_owner",
    "first_of_month",
    "seconds_between",
    "hour_start",
    "map_values",
    "sunday_of",
    "sunday_week_number",
    "calendar_week_label",
    "week_year_label",
]
