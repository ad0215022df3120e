"""Column expressions shared by the operators."""

from armature.functions.assignment import arm_for_unit, hash_unit, hashed_arm
from armature.functions.stats import (
    chi_square_tail_1df,
    critical_value,
    erfc,
    pooled_z,
    ratio,
    two_sided_p,
    welch_t,
    wilson_bounds,
)
from armature.functions.text import (
    FULFILLED_STATUSES,
    KNOWN_STATUSES,
    grouped_int_text,
    money_text,
    normalised_label,
    normalised_status,
    percent_text,
)

__all__ = [
    "FULFILLED_STATUSES",
    "KNOWN_STATUSES",
    "arm_for_unit",
    "chi_square_tail_1df",
    "critical_value",
    "erfc",
    "grouped_int_text",
    "hash_unit",
    "hashed_arm",
    "money_text",
    "normalised_label",
    "normalised_status",
    "percent_text",
    "pooled_z",
    "ratio",
    "two_sided_p",
    "welch_t",
    "wilson_bounds",
]
