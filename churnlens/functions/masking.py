"""Finding and masking e-mail addresses and phone numbers in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.columns import as_column

# An e-mail address: a run of letters, digits or ._%+- characters, '@', then
# dot-separated labels of letters, digits or hyphens, the last with at least two
# letters anywhere in it. Letters are those of any script.
EMAIL_PATTERN = r"[\p{L}0-9._%+-]+@(?:[\p{L}0-9-]+\.)*[0-9-]*\p{L}[0-9-]*\p{L}[\p{L}0-9-]*"

# A phone number: three digits, '-', four digits, not next to another digit.
PHONE_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{4}(?![0-9])"

EMAIL_MASK = "[email]"
PHONE_MASK = "[phone]"


def contains_email(col) -> Column:
    return F.coalesce(as_column(col).rlike(EMAIL_PATTERN), F.lit(False))


def contains_phone(col) -> Column:
    return F.coalesce(as_column(col).rlike(PHONE_PATTERN), F.lit(False))


def mask_pii(col) -> Column:
    """Replace every address with ``[email]`` and every phone number with ``[phone]``."""
    masked = F.regexp_replace(as_column(col), EMAIL_PATTERN, EMAIL_MASK)
    return F.regexp_replace(masked, PHONE_PATTERN, PHONE_MASK)
