"""Scalar column expressions: null tokens, stripping, number parsing, labels, dates."""

from starling.functions.cleaning import (
    churn_label,
    is_number_text,
    null_tokens_to_null,
    parsed_is_number,
    parsed_is_whole,
    parsed_number_or_fail,
    parsed_number_or_null,
    parsed_whole_or_fail,
    parsed_whole_or_null,
    resolve_date,
    strip,
    utc_date,
    with_parsed_numbers,
)

__all__ = [
    "churn_label", "is_number_text", "null_tokens_to_null", "parsed_is_number", "parsed_is_whole",
    "parsed_number_or_fail", "parsed_number_or_null", "parsed_whole_or_fail", "parsed_whole_or_null",
    "resolve_date", "strip", "utc_date", "with_parsed_numbers",
]
