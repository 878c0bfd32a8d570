"""Column expressions shared by batch and streaming operators."""

from sensorflow.functions.values import (
    is_usable_number,
    lenient_text,
    parse_coordinate,
    parse_number,
    parse_timestamp,
    percentage,
)

__all__ = [
    "is_usable_number",
    "lenient_text",
    "parse_coordinate",
    "parse_number",
    "parse_timestamp",
    "percentage",
]
