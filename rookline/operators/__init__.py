"""Reusable DataFrame operators built from Spark's own aggregates and windows."""

from rookline.operators.relational import (
    Order,
    approx_distinct,
    asc,
    desc,
    distinct_row_counts,
    exact_median,
    nearest_rank_quantiles,
    order_key,
    pick_one,
    pivot_count,
    prefix_columns,
    strictly_below_counts,
    top_k_per_group,
    value_counts_cumulative,
    with_previous,
)

__all__ = [
    "Order",
    "approx_distinct",
    "asc",
    "desc",
    "distinct_row_counts",
    "exact_median",
    "nearest_rank_quantiles",
    "order_key",
    "pick_one",
    "pivot_count",
    "prefix_columns",
    "strictly_below_counts",
    "top_k_per_group",
    "value_counts_cumulative",
    "with_previous",
]
