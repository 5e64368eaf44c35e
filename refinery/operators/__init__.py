"""DataFrame operators: deduplication, ranking, keyed corrections, constraint checks, profiling."""

from refinery.operators.checks import (
    castability_violations,
    foreign_key_orphans,
    length_violations,
    primary_key_violations,
    value_rule_counts,
)
from refinery.operators.correction import keyed_correction
from refinery.operators.dedup import keep_first, mark_first
from refinery.operators.joins import broadcast_if_small
from refinery.operators.profiling import (
    distinct_values,
    duplicate_keys,
    max_lengths,
    profile_tables,
    profile_tables_approx,
    row_counts,
)
from refinery.operators.ranking import rank_within, top_with_ties

__all__ = [
    "broadcast_if_small",
    "castability_violations",
    "distinct_values",
    "duplicate_keys",
    "foreign_key_orphans",
    "keep_first",
    "keyed_correction",
    "length_violations",
    "mark_first",
    "max_lengths",
    "primary_key_violations",
    "profile_tables",
    "profile_tables_approx",
    "rank_within",
    "row_counts",
    "top_with_ties",
    "value_rule_counts",
]
