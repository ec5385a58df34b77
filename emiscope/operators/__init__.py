"""Generic DataFrame -> DataFrame operators; they know nothing about emissions."""

from emiscope.operators.aggregate import (global_sum, grouped_sum, positions, sort_series,
                                         top_n_with_ties)
from emiscope.operators.joins import (broadcast_if_small, left_join_lookup,
                                      left_join_mapped_keys, natural_inner_join)
from emiscope.operators.quantiles import (approx_quantiles, box_outliers, box_stats,
                                          exact_quantiles, group_median, order_by_statistic,
                                          value_counts)
from emiscope.operators.reshape import (adjacent_differences, period_change, period_label,
                                        period_totals_wide, pivot_wide, previous_period_diff,
                                        unpivot_long)

__all__ = [
    "adjacent_differences", "approx_quantiles", "box_outliers", "box_stats",
    "broadcast_if_small", "exact_quantiles", "global_sum",
    "group_median", "grouped_sum", "left_join_lookup", "left_join_mapped_keys", "natural_inner_join", "period_change",
    "order_by_statistic", "period_label", "period_totals_wide", "pivot_wide", "positions", "previous_period_diff",
    "sort_series", "top_n_with_ties", "unpivot_long", "value_counts",
]
