"""Reusable operators on any DataFrame: ties-kept ranking, as-of lookups,
zero-filled counts, list decoding and state-history pair counts."""
from patronage.operators.dealing import dealt
from patronage.operators.histories import (
    earlier_count,
    equal_width_histogram,
    month_end_holdings,
    next_distinct_time,
    pairs_into_period,
    state_grain,
    time_to_event,
    transition_counts,
)
from patronage.operators.lists import decode_lists, token_counts
from patronage.operators.ordered_counts import counts_below
from patronage.operators.pairs import pair_counts
from patronage.operators.spines import category_counts, date_spine, dense_counts, integer_spine

__all__ = [
    "category_counts",
    "counts_below",
    "date_spine",
    "dealt",
    "decode_lists",
    "dense_counts",
    "earlier_count",
    "equal_width_histogram",
    "integer_spine",
    "month_end_holdings",
    "next_distinct_time",
    "pair_counts",
    "pairs_into_period",
    "state_grain",
    "time_to_event",
    "token_counts",
    "transition_counts",
]
