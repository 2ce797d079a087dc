"""Column-level functions: tokens, recodes, dates, ages and keys."""

from twofold.functions.dates import (
    age_in_years,
    date_shape,
    format_dmy,
    format_stamp,
    infer_date_format,
    parse_date_lenient,
    parse_date_with_format,
    ymd_separator,
    DATE_FORMATS,
)
from twofold.functions.text import (
    MISSING_TOKENS,
    GENDER_CODES,
    is_missing,
    normalize_token,
    null_tokens,
    recode_with_default,
    standardize_gender,
    strip_edges,
    email_key,
    name_key,
)
from twofold.functions.scalar import apply_scalar

__all__ = [
    "DATE_FORMATS",
    "GENDER_CODES",
    "MISSING_TOKENS",
    "date_shape",
    "email_key",
    "format_dmy",
    "format_stamp",
    "infer_date_format",
    "is_missing",
    "name_key",
    "null_tokens",
    "parse_date_with_format",
    "ymd_separator",
    "strip_edges",
]
