"""Column-expression helpers shared by the staging models and marts."""

from hangar.functions.expressions import (
    WHITESPACE,
    days_between,
    duration_hours,
    exact_mean_double,
    exact_sum_double,
    iso_date,
    month_start,
    norm_text,
    pct,
    round2,
    safe_div,
    sum_money,
    mean_money,
    trim_ws,
)

__all__ = [
    "WHITESPACE",
    "days_between",
    "duration_hours",
    "exact_mean_double",
    "exact_sum_double",
    "iso_date",
    "month_start",
    "norm_text",
    "pct",
    "round2",
    "safe_div",
    "sum_money",
    "mean_money",
    "trim_ws",
]
