"""Column expressions shared by the staging models, marts and analyses."""

from salesmart.functions.columns import (
    GROSS_TYPE,
    NET_TYPE,
    as_text,
    contains_ci,
    decode,
    discount_applied,
    empty_sum,
    full_name,
    gross_total,
    lead_time_shipping,
    month_key,
    month_label,
    month_name,
    net_total,
    order_delayed,
    place_key,
    ratio,
    whole_days,
)

__all__ = [
    "GROSS_TYPE",
    "NET_TYPE",
    "as_text",
    "contains_ci",
    "decode",
    "discount_applied",
    "empty_sum",
    "full_name",
    "gross_total",
    "lead_time_shipping",
    "month_key",
    "month_label",
    "month_name",
    "net_total",
    "order_delayed",
    "place_key",
    "ratio",
    "whole_days",
]
