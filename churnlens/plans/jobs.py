"""End-to-end batch jobs: load the customer file, publish reports, refresh daily.

* :func:`ingest` rebuilds the staging table from a customer file in one
  parallel write: every line is kept (duplicates too), missing IDs and ages
  are filled, identifiers are pseudonymized. Rows read and rows loaded are
  counted with observations on the same pass, so counting costs no extra scan.
* :func:`publish_reports` computes the six reports from one scan of staging,
  materializes them before the first write, then replaces the six tables.
* :func:`full_refresh` runs both; reports run only when ingestion succeeded.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.cleaning import clean_customer_lines
from churnlens.operators.reports import REPORTS, all_reports, split_reports, stack_reports
from churnlens.schema import REQUIRED_COLUMNS, require_columns

log = logging.getLogger(__name__)

STAGING_TABLE = "customer_churn_stage"
# Digests of customers whose records were erased; no load brings them back.
ERASED_TABLE = "erased_customers"


class EmptyInputWarning(UserWarning):
    """The customer file had no lines; staging was left as it was."""


class IncompleteTableError(RuntimeError):
    """A table's last write did not finish; its content must not be used."""


def read_complete(spark: SparkSession, store, table: str) -> DataFrame:
    """Read a table, refusing one whose last write did not finish."""
    if not store.complete(spark, table):
        raise IncompleteTableError(f"table {table} is missing or its last write did not finish")
    return store.read(spark, table)


def without_erased(spark: SparkSession, store, rows: DataFrame, digest: Column | None = None) -> DataFrame:
    """``rows`` but those of erased customers; ``digest`` is the customer's, by default ``CustomerID``."""
    if not store.exists(spark, ERASED_TABLE):
        return rows
    erased = store.read(spark, ERASED_TABLE).select(F.col("CustomerID").alias("_erased"))
    digest = F.col("CustomerID") if digest is None else digest
    return rows.join(erased, digest == F.col("_erased"), "left_anti")


@dataclass(frozen=True)
class IngestResult:
    rows_read: int
    rows_loaded: int
    written: bool


def ingest(raw: DataFrame, store, table: str = STAGING_TABLE) -> IngestResult:
    """Replace the staging table with the cleaned form of every raw line, but those of erased customers.

    ``raw`` holds the customer file's lines as text. Raises ``ValueError`` when
    ``CustomerID`` or ``Age`` is missing. With no lines nothing is written, the
    previous staging table stays, and the result reports 0 rows.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    if raw.isEmpty():
        log.warning("customer file is empty; staging table %s left unchanged", table)
        return IngestResult(0, 0, False)
    read_obs, loaded_obs = Observation("rows_read"), Observation("rows_loaded")
    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    staged = without_erased(raw.sparkSession, store, clean_customer_lines(counted)).observe(loaded_obs, F.count(F.lit(1)).alias("n"))
    store.write(staged, table)
    result = IngestResult(int(read_obs.get["n"]), int(loaded_obs.get["n"]), True)
    log.info("staged %d of %d customer lines into %s", result.rows_loaded, result.rows_read, table)
    return result


def compute_reports(staged: DataFrame) -> DataFrame:
    """All six reports stacked, materialized in the shared checkpoint folder.

    Checkpointing computes every report before any table is replaced and cuts
    the lineage back to the staging scan, so the six writes read a few rows
    each instead of rescanning staging.
    """
    return all_reports(staged).checkpoint(eager=True)


def publish_reports(spark: SparkSession, store, staging_table: str = STAGING_TABLE) -> DataFrame:
    """Replace the six report tables from the staging table; return them stacked.

    If staging cannot be read, or its last write did not finish, the error
    propagates before anything is written. The six writes are independent: a
    failure part-way leaves some tables old and some new, and rerunning the
    job repairs that.
    """
    return replace_reports(spark, store, read_complete(spark, store, staging_table))


def replace_reports(spark: SparkSession, store, rows: DataFrame) -> DataFrame:
    """Replace the six report tables by reports of ``rows``; return them stacked."""
    stacked = compute_reports(rows)
    for name, table in split_reports(stacked).items():
        store.write(table, name)
    return read_reports(spark, store)


def read_reports(spark: SparkSession, store) -> DataFrame:
    """The six published report tables, stacked."""
    return stack_reports({name: store.read(spark, name) for name in REPORTS})


def full_refresh(spark: SparkSession, raw: DataFrame, store, staging_table: str = STAGING_TABLE) -> DataFrame:
    """Rebuild staging from ``raw``, then the six reports; return them stacked.

    An ingestion error propagates and leaves the reports untouched. An empty
    file keeps the previous staging table, rebuilds the reports from it and
    raises an :class:`EmptyInputWarning`. Rerunning replaces, never appends.
    """
    result = ingest(raw, store, staging_table)
    if not result.written:
        warnings.warn("customer file has no lines; reports rebuilt from the previous staging table", EmptyInputWarning)
    return publish_reports(spark, store, staging_table)
