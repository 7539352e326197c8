"""Reusable table operators: lookups, mergeable statistics, rankings, sketches."""

from feedlens.operators.relational import (
    best_row,
    count_by,
    lookup,
    mean_of,
    merge_sum_count,
    rating_stats,
    segment_stats,
    sum_count,
    top_k_per_group,
    union_all,
)

__all__ = [
    "best_row",
    "count_by",
    "lookup",
    "mean_of",
    "merge_sum_count",
    "rating_stats",
    "segment_stats",
    "sum_count",
    "top_k_per_group",
    "union_all",
]
