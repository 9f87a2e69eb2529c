"""Scalar and row-generating column functions, all built-in Spark expressions."""

from quarry.functions.text import delimiter_count, split_levels, strip_symbols, text_ops
from quarry.functions.lists import explode_list, explode_zipped, list_length, parse_id_list
from quarry.functions.dates import (date_bucket, date_parts, date_shift, elapsed, month_series,
                                    parse_datetime, whole_months)
from quarry.functions.numbers import key_hash, key_unit, keyed_random_int, leading_number, math_ops

__all__ = ["delimiter_count", "split_levels", "strip_symbols", "text_ops", "explode_list",
           "explode_zipped", "list_length", "parse_id_list", "date_bucket", "date_parts",
           "date_shift", "elapsed", "month_series", "parse_datetime", "whole_months", "key_hash",
           "key_unit", "keyed_random_int", "leading_number", "math_ops"]
