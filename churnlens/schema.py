"""Column names and schemas of the customer file, the change feed and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Columns of the full customer file, in file order.
CUSTOMER_COLUMNS = [
    "CustomerID",
    "Age",
    "Gender",
    "Tenure",
    "MonthlyCharges",
    "ContractType",
    "InternetService",
    "TotalCharges",
    "TechSupport",
    "Churn",
    "Email",
    "Region",
    "Notes",
]

# Record columns carried by each line of a delta file (no Notes).
RECORD_COLUMNS = CUSTOMER_COLUMNS[:-1]

# Record columns compared when deciding whether a change altered a customer.
COMPARED_COLUMNS = RECORD_COLUMNS[1:]

# Columns the staged table must have.
REQUIRED_COLUMNS = ["CustomerID", "Age"]

# Categorical columns of the customer file.
CATEGORY_COLUMNS = ["Gender", "ContractType", "InternetService", "TechSupport", "Churn", "Region"]

# Text columns that hold numbers.
NUMERIC_TEXT_COLUMNS = ["Age", "Tenure", "MonthlyCharges", "TotalCharges"]

# Churn label values.
CHURNED = "Yes"
RETAINED = "No"

# Placeholder for a missing customer ID, hashed like any other ID.
UNKNOWN_ID = "Unknown"

CUSTOMER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS])

DELTA_LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("source_system", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
        T.StructField("declared_rows", T.LongType(), False),
    ]
)


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column of ``df`` whose name equals ``name`` ignoring case."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Raise ``ValueError`` naming every column of ``names`` that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
