"""Reusable DataFrame -> DataFrame operators the reports are built from."""

from courierlens.operators.ranking import first_per_key, latest_per_key, top_n_per_group
from courierlens.operators.reshape import conform, different_rows, unpivot_flags, union_all
from courierlens.operators.lookups import lookup_join
from courierlens.operators.audit import table_freshness

__all__ = [
    "first_per_key",
    "latest_per_key",
    "top_n_per_group",
    "conform",
    "different_rows",
    "unpivot_flags",
    "union_all",
    "lookup_join",
    "table_freshness",
]
