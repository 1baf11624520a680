"""Properties of the reports over generated customer lines, odd values included."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.functions import clean_customer_lines, parse_double
from churnlens.operators import reports
from churnlens.schema import CUSTOMER_TEXT_SCHEMA

# Made-up field values, mixing clean values with the dirt seen in customer files.
numbers = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "n/a", "unknown", "$12.50", "12.5", " 7 ", "-1", "1e2", "3000000000"]),
    st.integers(-5, 80).map(str),
    st.decimals(0, 9999, places=2, allow_nan=False).map(str),
)
labels = st.one_of(st.none(), st.sampled_from(["Yes", "No", "yes", " No", "", "Two Year", "DSL", "Südhafen"]))
ids = st.one_of(st.none(), st.sampled_from(["", " ", "007", "7", "3100000"]), st.integers(0, 50).map(str))
line = st.tuples(ids, numbers, labels, numbers, numbers, labels, labels, numbers, labels, labels, labels, labels, labels)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_reports_balance_and_ignore_partitioning(spark, rows):
    raw = spark.createDataFrame(rows, CUSTOMER_TEXT_SCHEMA)
    staged = clean_customer_lines(raw)
    n = len(rows)
    revenue = staged.select(F.sum(parse_double("TotalCharges"))).first()[0]

    stacked = reports.all_reports(staged)
    one = sorted(map(tuple, stacked.collect()), key=repr)
    many = sorted(map(tuple, reports.all_reports(staged.repartition(7)).collect()), key=repr)
    assert len(one) == len(many)
    for a, b in zip(one, many):  # sums of doubles may differ in their last digits
        assert all(x == y or x == pytest.approx(y, rel=1e-9) for x, y in zip(a, b))

    tables = reports.split_reports(stacked)
    for name in reports.REPORTS:
        single = sorted(map(tuple, reports.report(staged, name).collect()), key=repr)
        assert len(tables[name].collect()) == len(single)
        assert sum(r.Total_Customers for r in tables[name].collect()) == n
        total = [r.Total_Revenue for r in tables[name].collect() if r.Total_Revenue is not None]
        if revenue is None:
            assert not total
        else:
            assert abs(sum(total) - revenue) <= 1e-6 * max(1.0, abs(revenue))
