"""Scalar column functions."""

from wardflow.functions.scalars import (
    age_years,
    length_of_stay_days,
    nested_field,
    null_safe_differs,
    parse_date,
    parse_instant,
    reference_id,
    typed_value,
    usable_id,
)

__all__ = [
    "age_years", "length_of_stay_days", "nested_field", "null_safe_differs",
    "parse_date", "parse_instant", "reference_id", "typed_value", "usable_id",
]
