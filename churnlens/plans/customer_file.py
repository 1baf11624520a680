"""Named jobs over the full customer file, each a function of ``(spark, base_dir)``.

``base_dir`` holds the input tables as ``<name>.parquet``; the customer file
is ``customer_extract``, every field as text. Jobs that write (staging,
reports, round trips) do so into a fresh folder under the session's shared
checkpoint root and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.buckets import tenure_bucket
from churnlens.functions.cleaning import clean_customer_lines, fill_missing_text, is_missing, pseudonymize, pseudonymize_id
from churnlens.functions.parsing import parse_double, parse_int
from churnlens.operators import batches, presentation, profiling, reports, segments, survival
from churnlens.plans import jobs
from churnlens.sources.files import infer_csv_schema, read_csv, read_customer_csv, read_table, write_csv
from churnlens.sources.stores import JdbcStore, ParquetStore, load_batched
from churnlens.sources.workspace import new_work_dir

EXTRACT = "customer_extract"
CHUNK_SIZE = 500


def extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXTRACT)


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_customer_lines(extract(spark, base_dir))


def work_store(spark: SparkSession, label: str) -> ParquetStore:
    return ParquetStore(new_work_dir(spark, label))


def _published(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    store = work_store(spark, name)
    store.write(reports.report(staged(spark, base_dir), name), name)
    return store.read(spark, name)


# -- the six reports -------------------------------------------------------


def churn_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned vs retained: customers, average tenure and monthly charge, revenue."""
    return _published(spark, base_dir, "churn_aggregates")


def contract_type_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _published(spark, base_dir, "contract_type_aggregates")


def internet_service_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _published(spark, base_dir, "internet_service_aggregates")


def tech_support_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _published(spark, base_dir, "tech_support_aggregates")


def gender_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _published(spark, base_dir, "gender_aggregates")


def tenure_churn_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _published(spark, base_dir, "tenure_churn_aggregates")


# Measures of the region-by-contract report, in output order.
SEGMENT_MEASURES = ["Total_Customers", "Avg_Age", "Avg_Tenure", "Avg_MonthlyCharges", "Total_Revenue"]


def segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five measures by region and contract type."""
    return reports.segment_report(staged(spark, base_dir), ["Region", "ContractType"], SEGMENT_MEASURES)


# -- presentation ----------------------------------------------------------


def churn_summary_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.format_report(reports.churn_aggregates(staged(spark, base_dir)))


def tenure_charges_series(spark: SparkSession, base_dir: str) -> DataFrame:
    churn = reports.churn_aggregates(staged(spark, base_dir))
    return presentation.metric_series(churn, "Churn", ["Avg_Tenure", "Avg_MonthlyCharges"])


def revenue_series(spark: SparkSession, base_dir: str) -> DataFrame:
    churn = reports.churn_aggregates(staged(spark, base_dir))
    return presentation.metric_series(churn, "Churn", ["Total_Revenue"])


# -- jobs ------------------------------------------------------------------


def ingest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every line of the customer file; return the staged table."""
    store = work_store(spark, "staging")
    jobs.ingest(extract(spark, base_dir), store)
    return store.read(spark, jobs.STAGING_TABLE)


def publish_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    store = work_store(spark, "publish")
    jobs.ingest(extract(spark, base_dir), store)
    return jobs.publish_reports(spark, store)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.full_refresh(spark, extract(spark, base_dir), work_store(spark, "refresh"))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read from the customer file and rows found in staging after the load."""
    raw = extract(spark, base_dir)
    store = work_store(spark, "row-count")
    jobs.ingest(raw, store)
    loaded = store.read(spark, jobs.STAGING_TABLE)
    rows_read = raw.select(F.count(F.lit(1))).scalar()
    return loaded.select(rows_read.alias("rows_read"), F.count(F.lit(1)).alias("rows_loaded"))


def take_chunk(spark: SparkSession, base_dir: str) -> DataFrame:
    return batches.take_chunk(extract(spark, base_dir), CHUNK_SIZE)


def remaining_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = extract(spark, base_dir)
    return batches.remaining_rows(raw, batches.take_chunk(raw, CHUNK_SIZE))


def staging_store_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write staged rows twice to a staging folder and read back the single copy."""
    store = work_store(spark, "round-trip")
    rows = staged(spark, base_dir)
    store.write(rows, jobs.STAGING_TABLE)
    store.write(rows, jobs.STAGING_TABLE)
    return store.read(spark, jobs.STAGING_TABLE)


def batched_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load staged rows into a database table in batches of 500 and read the table.

    Runs against an embedded in-memory Derby database, which only the
    driver's JVM can reach; on a cluster, pass a shared database's URL to
    :func:`churnlens.sources.stores.load_batched` instead.
    """
    store = embedded_database()
    load_batched(staged(spark, base_dir), store, "customer_churn_stage", batch_size=CHUNK_SIZE)
    return store.read(spark, "customer_churn_stage")


def embedded_database(read_parts: int = 8) -> JdbcStore:
    """A new in-memory database, read in parallel by parts of its tables."""
    url = f"jdbc:derby:memory:churnlens_{uuid.uuid4().hex[:12]};create=true"
    return JdbcStore(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, max_connections=4, read_parts=read_parts)


def jdbc_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the six report tables in a database twice over JDBC; read them back stacked.

    Uses an embedded in-memory Derby database (see :func:`batched_load`).
    """
    store = embedded_database(read_parts=0)  # a report table has a few rows
    stacked = jobs.compute_reports(staged(spark, base_dir))
    for _ in range(2):
        for name, table in reports.split_reports(stacked).items():
            store.write(table, name)
    return jobs.read_reports(spark, store)


def jdbc_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the customer file into a database table and read the whole table back over JDBC."""
    store = embedded_database()
    store.write(staged(spark, base_dir), jobs.STAGING_TABLE)
    return store.read(spark, jobs.STAGING_TABLE)


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer file as CSV, then read it with a header and inferred column types."""
    path = new_work_dir(spark, "csv-scan")
    write_csv(extract(spark, base_dir), path)
    return read_csv(spark, path, multi_line=True)


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_work_dir(spark, "csv")
    write_csv(extract(spark, base_dir), path)
    return read_customer_csv(spark, path, multi_line=True)


def extract_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column types that CSV schema inference assigns to the customer file."""
    path = new_work_dir(spark, "csv-infer")
    write_csv(extract(spark, base_dir), path)
    return profiling.column_types(spark, infer_csv_schema(spark, path, multi_line=True))


# -- column rules ----------------------------------------------------------


def fill_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract(spark, base_dir).select(
        F.col("CustomerID").alias("raw_id"), fill_missing_text("CustomerID", "Unknown").alias("CustomerID")
    )


def is_missing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: the ID and age as given, each with whether it is missing (NULL or empty)."""
    return extract(spark, base_dir).select(
        "CustomerID",
        is_missing("CustomerID").alias("CustomerID_missing"),
        "Age",
        is_missing("Age").alias("Age_missing"),
    )


def is_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: whether the customer file has no line, reading at most one row."""
    return batches.emptiness(extract(spark, base_dir)).select(F.lit(EXTRACT).alias("table_name"), "empty")


def fill_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract(spark, base_dir).select(F.col("Age").alias("raw_age"), fill_missing_text("Age", "0").alias("Age"))


def tenure_bucket_query(spark: SparkSession, base_dir: str) -> DataFrame:
    tenure = parse_int("Tenure")
    return extract(spark, base_dir).select(tenure.alias("Tenure"), tenure_bucket(tenure).alias("Tenure_Bucket"))


def hash_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract(spark, base_dir).select(
        F.col("CustomerID").alias("raw_id"), pseudonymize_id("CustomerID").alias("CustomerID")
    )


def hash_email(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = extract(spark, base_dir)
    emails = [c for c in raw.columns if c.lower() == "email"]
    return pseudonymize(raw.select(*[F.col(c).alias("raw_email") for c in emails], *emails), [], optional=["Email"])


def cast_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract(spark, base_dir).select(
        F.col("TotalCharges").alias("raw_total"),
        parse_double("TotalCharges").alias("TotalCharges"),
        F.col("MonthlyCharges").alias("raw_monthly"),
        parse_double("MonthlyCharges").alias("MonthlyCharges"),
    )


def cast_tenure_age(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = extract(spark, base_dir).withColumn("Age", fill_missing_text("Age", "0"))
    return filled.select(
        F.col("Tenure").alias("raw_tenure"),
        parse_int("Tenure").alias("Tenure"),
        F.col("Age").alias("raw_age"),
        parse_int("Age").alias("Age"),
    )


# -- data quality ----------------------------------------------------------


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_value_profile(extract(spark, base_dir))


def category_value_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_value_inventory(extract(spark, base_dir))


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_lines(extract(spark, base_dir))


def conflicting_customer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.conflicting_customer_records(extract(spark, base_dir))


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage only loadable lines; write the others, with reasons, to a quarantine folder."""
    store = work_store(spark, "quarantine")
    loadable, quarantined = profiling.split_quarantine(extract(spark, base_dir))
    store.write(quarantined, "quarantined_customer_lines")
    jobs.ingest(loadable, store)
    out = store.read(spark, "quarantined_customer_lines")
    return out.select("CustomerID", "Age", "Tenure", "MonthlyCharges", "TotalCharges", "reasons")


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the six reports, then check the written tables against the written staging table."""
    store = work_store(spark, "reconciliation")
    published = jobs.full_refresh(spark, extract(spark, base_dir), store)
    return reports.reconcile_reports(published, jobs.read_complete(spark, store, jobs.STAGING_TABLE))


# -- segment analytics -----------------------------------------------------


def churn_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.churn_rate_by_segment(staged(spark, base_dir))


def revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.revenue_at_risk(staged(spark, base_dir))


def contract_internet_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.contract_internet_crosstab(extract(spark, base_dir))


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.revenue_rollup(staged(spark, base_dir))


def top_customers_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.top_customers_by_revenue(staged(spark, base_dir), 10)


def charge_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.charge_mismatch(staged(spark, base_dir), 0.2)


def monthly_charge_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.monthly_charge_histogram(extract(spark, base_dir))


def tenure_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.tenure_distribution(extract(spark, base_dir))


def shared_email_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.shared_email_customers(extract(spark, base_dir))


def notes_pii_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag notes holding addresses or phone numbers; stage a copy with them masked."""
    rows = staged(spark, base_dir)
    store = work_store(spark, "masked-notes")
    store.write(segments.mask_notes(rows), jobs.STAGING_TABLE)
    return segments.notes_pii_scan(rows)


def churn_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers who stay beyond each month of service, per contract type."""
    return survival.survival_curve(staged(spark, base_dir), "ContractType")
