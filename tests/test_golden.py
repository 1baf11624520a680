"""The nine-line edge file: every tenure band edge, missing IDs, ages, tenure,
e-mail and group key, the text 'None', an unreadable charge and a repeated line."""

from __future__ import annotations

import warnings
from pathlib import Path

import pytest

from churnlens.functions import clean_customer_lines
from churnlens.operators import reports
from churnlens.operators.batches import remaining_rows
from churnlens.plans import jobs
from churnlens.sources import ParquetStore, read_customer_csv

# Made-up customer lines for the test (invented IDs, charges and addresses).
EDGE_CSV = """CustomerID,Age,Gender,Tenure,MonthlyCharges,ContractType,InternetService,TotalCharges,TechSupport,Churn,Email
1,30,Female,0,50.0,Month-to-Month,DSL,0.0,No,Yes,a@example.com
2,,Male,11,70.0,Month-to-Month,Fiber Optic,770.0,No,Yes,
,40,Female,12,60.0,One-Year,DSL,720.0,Yes,No,c@example.com
,50,Male,23,80.0,One-Year,None,1840.0,Yes,No,d@example.com
5,60,Female,24,90.0,Two-Year,Fiber Optic,n/a,Yes,No,e@example.com
6,20,Male,47,40.0,Two-Year,,1880.0,No,Yes,f@example.com
7,35,Female,48,100.0,Two-Year,Fiber Optic,4800.0,Yes,No,g@example.com
8,45,Male,,30.0,Month-to-Month,DSL,300.0,No,Yes,h@example.com
7,35,Female,48,100.0,Two-Year,Fiber Optic,4800.0,Yes,No,g@example.com
"""

EXPECTED = {
    "churn_aggregates": {
        ("No",): (5, 31.0, 86.0, 12160.0),
        ("Yes",): (4, 19.3333, 47.5, 2950.0),
    },
    "contract_type_aggregates": {
        ("Month-to-Month",): (3, 5.5, 1070.0),
        ("One-Year",): (2, 17.5, 2560.0),
        ("Two-Year",): (4, 41.75, 11480.0),
    },
    "internet_service_aggregates": {
        ("DSL",): (3, 46.6667, 1020.0),
        ("Fiber Optic",): (4, 90.0, 10370.0),
        ("None",): (1, 80.0, 1840.0),
        (None,): (1, 40.0, 1880.0),
    },
    "tech_support_aggregates": {
        ("No",): (4, 19.3333, 2950.0),
        ("Yes",): (5, 31.0, 12160.0),
    },
    "gender_aggregates": {
        ("Female",): (5, 40.0, 26.4, 10320.0),
        ("Male",): (4, 28.75, 27.0, 4790.0),
    },
    "tenure_churn_aggregates": {
        ("0-12 months", "Yes"): (2, 60.0, 770.0),
        ("12-24 months", "No"): (2, 70.0, 2560.0),
        ("24-48 months", "No"): (1, 90.0, None),
        ("24-48 months", "Yes"): (1, 40.0, 1880.0),
        ("48+ months", "No"): (2, 100.0, 9600.0),
        ("48+ months", "Yes"): (1, 30.0, 300.0),
    },
}


@pytest.fixture
def edge_file(scratch) -> str:
    path = Path(scratch) / "edge.csv"
    path.write_text(EDGE_CSV)
    return str(path)


def _as_dict(df, keys):
    out = {}
    for row in df.collect():
        d = row.asDict()
        key = tuple(d.pop(k) for k in keys)
        out[key] = tuple(round(v, 4) if isinstance(v, float) else v for v in d.values())
    return out


@pytest.mark.parametrize("name", list(EXPECTED))
def test_each_report(spark, edge_file, name):
    staged = clean_customer_lines(read_customer_csv(spark, edge_file))
    keys, _ = reports.REPORTS[name]
    assert _as_dict(reports.report(staged, name), keys) == EXPECTED[name]


def test_single_scan_equals_each_report(spark, edge_file):
    staged = clean_customer_lines(read_customer_csv(spark, edge_file))
    tables = reports.split_reports(reports.all_reports(staged))
    for name, expected in EXPECTED.items():
        keys, _ = reports.REPORTS[name]
        assert _as_dict(tables[name], keys) == expected


def test_staged_digests(spark, edge_file):
    staged = clean_customer_lines(read_customer_csv(spark, edge_file)).collect()
    assert staged[0].CustomerID == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert staged[2].CustomerID == staged[3].CustomerID == (
        "b764cdc0eab7137467211272fa539f1260d1bf2e71bcf6ff3bdc960f5c16aa14"
    )
    assert staged[0].Email == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    assert staged[1].Email is None and staged[1].Age == "0"


def test_difference_is_a_set_difference(spark, edge_file):
    raw = read_customer_csv(spark, edge_file)
    churned = raw.filter("Churn = 'Yes'")
    assert remaining_rows(raw, churned).count() == 4
    assert raw.exceptAll(churned).count() == 5


def test_ingest_keeps_every_line_and_reruns_replace(spark, edge_file, scratch):
    store = ParquetStore(str(Path(scratch) / "store"))
    raw = read_customer_csv(spark, edge_file)
    first = jobs.full_refresh(spark, raw, store).collect()
    second = jobs.full_refresh(spark, raw, store).collect()
    assert store.read(spark, jobs.STAGING_TABLE).count() == 9
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_empty_file_keeps_staging_and_warns(spark, edge_file, scratch):
    store = ParquetStore(str(Path(scratch) / "store"))
    jobs.ingest(read_customer_csv(spark, edge_file), store)
    empty = Path(scratch) / "empty.csv"
    empty.write_text(EDGE_CSV.splitlines()[0] + "\n")
    raw = read_customer_csv(spark, str(empty))
    assert jobs.ingest(raw, store) == jobs.IngestResult(0, 0, False)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        stacked = jobs.full_refresh(spark, raw, store)
    assert any(issubclass(w.category, jobs.EmptyInputWarning) for w in caught)
    assert store.read(spark, jobs.STAGING_TABLE).count() == 9
    assert stacked.filter("report = 'churn_aggregates'").agg({"Total_Customers": "sum"}).first()[0] == 9


def test_missing_required_column_raises(spark):
    df = spark.createDataFrame([("1",)], "CustomerID string")
    with pytest.raises(ValueError):
        jobs.ingest(df, ParquetStore("/nonexistent-never-written"))


def test_extra_column_is_staged_unchanged(spark, scratch):
    df = spark.createDataFrame([("1", "30", "Øresby")], "CustomerID string, Age string, Region string")
    store = ParquetStore(str(Path(scratch) / "store"))
    result = jobs.ingest(df, store)
    assert result == jobs.IngestResult(1, 1, True)
    assert store.read(spark, jobs.STAGING_TABLE).first().Region == "Øresby"


def test_publish_refuses_an_unfinished_staging_write(spark, edge_file, scratch):
    store = ParquetStore(str(Path(scratch) / "store"))
    jobs.ingest(read_customer_csv(spark, edge_file), store)
    # Simulate a staging write that did not finish: this test made the folder.
    (Path(store.path(jobs.STAGING_TABLE)) / "_SUCCESS").unlink()
    with pytest.raises(jobs.IncompleteTableError):
        jobs.publish_reports(spark, store)
    assert not store.exists(spark, "churn_aggregates")
