"""Display formatting of report numbers.

``format_number`` rounds half to even on the exact binary value of the
double, so 0.125 gives ``0.12`` and 2.675 gives ``2.67``, the same as
Python's ``'{:,.2f}'``. Formatting is a JVM-side expression; no rows are
collected for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.columns import as_column


def with_separators(col, decimals: int = 2) -> Column:
    """``1234567.891`` -> ``'1,234,567.89'``; NULL stays NULL."""
    return F.format_number(as_column(col), decimals)


def fixed_decimals(col, decimals: int = 2) -> Column:
    """``34.4909`` -> ``'34.49'``: fixed decimals, no thousands separators."""
    return F.translate(F.format_number(as_column(col), decimals), ",", "")
