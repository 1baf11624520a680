"""churnlens: customer-churn analytics as Spark DataFrame jobs.

The package loads raw customer files and daily change feeds, cleans and
pseudonymizes them, keeps a staging table current, and publishes churn
reports, data-quality checks, change-history views, streaming counters and
churn models. Every function takes and returns Spark DataFrames (or Columns);
the caller owns the SparkSession and passes every path.

Sub-packages:

* ``functions``  - Column expressions: missing-value tests, number parsing,
  pseudonymization, tenure bands, display formatting, PII masking.
* ``sources``    - CSV, Parquet and JDBC readers and writers, the staging
  store and the shared working folder.
* ``operators``  - DataFrame-to-DataFrame building blocks: reports, batches,
  profiling, segment analytics, change-feed history, delta-file handling,
  approximate statistics and churn models.
* ``plans``      - End-to-end jobs (ingest, publish, refresh) and one
  ``(spark, base_dir)`` entry point per named query.
* ``streaming``  - Structured Streaming jobs over landing folders of delta
  files.
"""

__version__ = "0.1.0"
