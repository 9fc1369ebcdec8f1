"""Column functions shared by the operators; all are built-in Spark expressions."""

from layerflow.functions.columns import (
    file_name_time,
    is_number_text,
    iso_text,
    parse_number,
    page_file_name,
    page_of_file_name,
    same_values,
    utc_day,
    value_class,
)

__all__ = [
    "file_name_time",
    "is_number_text",
    "iso_text",
    "parse_number",
    "page_file_name",
    "page_of_file_name",
    "same_values",
    "utc_day",
    "value_class",
]
