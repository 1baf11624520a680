"""File sources and sinks: Parquet tables and customer CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.schema import CUSTOMER_COLUMNS, CUSTOMER_TEXT_SCHEMA, REQUIRED_COLUMNS


# Timestamp text written to CSV: ISO 8601 with microseconds and the UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a header row.

    Without ``schema`` the column types are inferred, which costs an extra
    pass over the data; pass a schema for production loads. Empty fields read
    as NULL. ``multi_line`` allows quoted line breaks but reads each file in
    one task, so leave it off for large files that have none.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_customer_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a customer file with every column as text, as the staging rules expect."""
    return read_csv(spark, path, CUSTOMER_TEXT_SCHEMA, multi_line=multi_line)


def read_customer_deliveries(spark: SparkSession, paths: list[str], multi_line: bool = False) -> DataFrame:
    """Read customer files that may each have another header, every column as text.

    ``paths`` has one file or folder for each delivery. Values go by column name,
    whatever its case or place. The customer file's columns come first, then any
    others, spelled as in the first delivery that has them; a column that a delivery
    lacks is NULL for its lines. A delivery without ``CustomerID`` or ``Age`` raises
    ``ValueError`` before any line is read.
    """
    spelled = {c.lower(): c for c in CUSTOMER_COLUMNS}
    deliveries = []
    for path in paths:
        lines = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').csv(path)
        lines = lines.toDF(*[spelled.setdefault(c.lower(), c) for c in lines.columns])
        if missing := [c for c in REQUIRED_COLUMNS if c not in lines.columns]:
            raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
        deliveries.append(lines)
    every = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in spelled.values()]))
    for lines in deliveries:
        every = every.unionByName(lines, allowMissingColumns=True)
    return every


def infer_csv_schema(spark: SparkSession, path: str, multi_line: bool = False) -> T.StructType:
    """Column types that schema inference gives a CSV file or folder."""
    return read_csv(spark, path, None, multi_line=multi_line).schema


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header row.

    Fields holding the separator, quotes or line breaks are quoted, with quotes
    doubled as in RFC 4180. Leading and trailing spaces are kept. Empty strings
    are written as empty fields, so they read back as NULL. Timestamps keep
    their microseconds and UTC offset.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
