"""Column expressions used by the operators; all are built-in Spark functions."""

from churnlens.functions.buckets import bucketize, tenure_bucket
from churnlens.functions.cleaning import (
    clean_customer_lines,
    fill_missing,
    fill_missing_text,
    is_missing,
    pseudonymize,
    pseudonymize_id,
    sha256_hex,
    unknown_digest,
)
from churnlens.functions.dates import utc_day, utc_month
from churnlens.functions.formatting import fixed_decimals, with_separators
from churnlens.functions.masking import contains_email, contains_phone, mask_pii
from churnlens.functions.parsing import (
    is_number_text,
    is_unreadable_number,
    parse_double,
    parse_int,
    trim_ws,
)

__all__ = [
    "bucketize",
    "clean_customer_lines",
    "contains_email",
    "contains_phone",
    "fill_missing",
    "fill_missing_text",
    "fixed_decimals",
    "is_missing",
    "is_number_text",
    "is_unreadable_number",
    "mask_pii",
    "parse_double",
    "parse_int",
    "pseudonymize",
    "pseudonymize_id",
    "sha256_hex",
    "tenure_bucket",
    "trim_ws",
    "unknown_digest",
    "utc_day",
    "utc_month",
    "with_separators",
]
