"""Column expressions shared by the operators."""

from meterflow.functions.columns import (
    calendar_parts,
    date_parts,
    hash_unit,
    hour_bucket,
    invalid_reading,
    seconds_between,
    valid_reading,
)

__all__ = [
    "calendar_parts",
    "date_parts",
    "hash_unit",
    "hour_bucket",
    "invalid_reading",
    "seconds_between",
    "valid_reading",
]
