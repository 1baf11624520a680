"""Filling missing values and pseudonymizing identifiers.

A value is *missing* when it is NULL or the empty string; whitespace-only text
is not missing. Customer IDs are filled with ``Unknown`` and then replaced by
the unsalted lower-case hex SHA-256 of their UTF-8 text, so all missing IDs
share one digest. E-mail addresses are hashed exactly as given (no trimming
or case folding) and NULL stays NULL. Unsalted digests are pseudonyms, not
anonymization: short IDs can be recovered by hashing guesses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import as_column
from churnlens.schema import UNKNOWN_ID, find_column, require_columns


def is_missing(col) -> Column:
    """True for NULL or the empty string; never NULL itself."""
    return F.coalesce(as_column(col).cast("string"), F.lit("")) == F.lit("")


def fill_missing_text(col, value: str) -> Column:
    """The column as text, with missing values replaced by ``value``."""
    c = as_column(col)
    return F.when(is_missing(c), F.lit(value)).otherwise(c.cast("string"))


def sha256_hex(col) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL stays NULL."""
    return F.sha2(as_column(col).cast("string"), 256)


def pseudonymize_id(col) -> Column:
    """Digest of the ID, with missing IDs hashed as ``Unknown``."""
    return sha256_hex(fill_missing_text(col, UNKNOWN_ID))


def unknown_digest() -> Column:
    """The digest every missing customer ID ends up with."""
    return F.sha2(F.lit(UNKNOWN_ID), 256)


def fill_missing(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Replace missing values of the given columns; the columns become text."""
    return df.withColumns({c: fill_missing_text(c, v) for c, v in values.items()})


def pseudonymize(df: DataFrame, columns: list[str], optional: list[str] | None = None) -> DataFrame:
    """Hash ``columns`` (which must exist) and any ``optional`` column present.

    Optional columns are found by name regardless of case, so an ``email``
    column is hashed just like ``Email``.
    """
    require_columns(df, columns)
    targets = list(columns)
    for name in optional or []:
        found = find_column(df, name)
        if found is not None and found not in targets:
            targets.append(found)
    return df.withColumns({c: sha256_hex(c) for c in targets})


def clean_customer_lines(df: DataFrame) -> DataFrame:
    """Staged form of raw customer lines.

    Fills missing IDs with ``Unknown`` and missing ages with ``0``, hashes the
    ID and any e-mail column, and copies every other column unchanged. It is a
    single projection: no shuffle, and column order is kept.
    """
    require_columns(df, ["CustomerID", "Age"])
    filled = fill_missing(df, {"CustomerID": UNKNOWN_ID, "Age": "0"})
    return pseudonymize(filled, ["CustomerID"], optional=["Email"])
