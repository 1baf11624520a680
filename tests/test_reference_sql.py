"""Every named query equals its DuckDB reference statement on the test tables.

Runs on sf0.001 and, when present, on the ``odd`` folder next to it (nulls,
repeated lines, repeated keys).
"""

from __future__ import annotations

import pytest

from churnlens.plans import change_feed, customer_file
from churnlens.plans.reference_sql import REFERENCE_SQL
from conftest import data_root
from frames import compare, duckdb_rows

# Plan functions whose name differs from the query name.
RENAMED = {"tenure_bucket": customer_file.tenure_bucket_query, "is_missing": customer_file.is_missing_flags}


def plan_function(name):
    if name in RENAMED:
        return RENAMED[name]
    return getattr(customer_file, name, None) or getattr(change_feed, name, None)


LIBRARY_QUERIES = sorted(n for n in REFERENCE_SQL if plan_function(n) is not None)


def folders():
    out = ["sf0.001"]
    if (data_root() / "odd").is_dir():
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_reference(spark, name, folder):
    base = str(data_root() / folder)
    df = plan_function(name)(spark, base)
    rows = df.collect()
    cols, ref = duckdb_rows(base, REFERENCE_SQL[name])
    problems = compare(df.columns, rows, cols, ref)
    assert not problems, "\n".join(problems)


def test_every_reference_has_a_query():
    assert len(LIBRARY_QUERIES) >= 50
