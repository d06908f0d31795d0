"""Column expressions shared by the rules, profiles and raw-file readers."""

from tablecontracts.functions.columns import (
    is_missing,
    is_present,
    normalize_name,
    normalize_name_col,
    type_name,
)

__all__ = ["is_missing", "is_present", "normalize_name", "normalize_name_col", "type_name"]
