"""Column functions: native Spark expressions for parsing, text, arrays and recoding."""

from readership.functions.arrays import (
    REFERENCE_TYPE,
    array_dedup,
    array_range_sum,
    array_to_strings,
    array_to_structs,
)
from readership.functions.parsing import (
    epoch_month_start,
    epoch_seconds,
    month_key,
    month_offset,
    month_ordinal,
    parse_int,
    parse_report_date,
)
from readership.functions.text import (
    case_recode,
    holds_token,
    null_default,
    remove_chars,
    str_remove,
)

__all__ = [
    "REFERENCE_TYPE",
    "array_dedup",
    "array_range_sum",
    "array_to_strings",
    "array_to_structs",
    "case_recode",
    "epoch_month_start",
    "epoch_seconds",
    "holds_token",
    "month_key",
    "month_offset",
    "month_ordinal",
    "null_default",
    "parse_int",
    "parse_report_date",
    "remove_chars",
    "str_remove",
]
