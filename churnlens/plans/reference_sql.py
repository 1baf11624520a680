"""DuckDB SQL stating what the named queries return, used to test them.

Each statement reads the input tables as views named ``customer_extract``,
``customer_updates`` and ``delta_manifest`` and spells out the rules of its
query directly: text read as a number only when it is a plain decimal number
after trimming white space, money added as ``DECIMAL(18,4)``, missing meaning
NULL or the empty string, digests as lower-case hex SHA-256. The statements
are written independently of the Spark plans, so agreement between the two is
a real check. Approximate, streaming-window and model queries have no exact
statement and are absent.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _dbl(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END)"


def _money(c: str) -> str:
    return _dbl(c)


def _missing(c: str) -> str:
    return f"(coalesce({c}, '') = '')"


def _id_digest(c: str = "CustomerID") -> str:
    return f"sha256(CASE WHEN {_missing(c)} THEN 'Unknown' ELSE {c} END)"


def _bucket(t: str) -> str:
    return (
        f"(CASE WHEN {t} < 12 THEN '0-12 months' WHEN {t} < 24 THEN '12-24 months' "
        f"WHEN {t} < 48 THEN '24-48 months' ELSE '48+ months' END)"
    )


RECORD = [
    "Gender",
    "Tenure",
    "MonthlyCharges",
    "ContractType",
    "InternetService",
    "TotalCharges",
    "TechSupport",
    "Churn",
]
ALL13 = [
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

# Staged extract lines: IDs filled and hashed, ages filled, e-mails hashed.
STAGED_CTE = f"""staged AS (
  SELECT {_id_digest()} AS CustomerID,
         CASE WHEN {_missing('Age')} THEN '0' ELSE Age END AS Age,
         Gender, Tenure, MonthlyCharges, ContractType, InternetService, TotalCharges,
         TechSupport, Churn, sha256(Email) AS Email, Region, Notes
  FROM customer_extract)"""

_MEASURE_SQL = {
    "Total_Customers": "COUNT(*)",
    "Avg_Tenure": f"AVG({_int('Tenure')})",
    "Avg_MonthlyCharges": f"CAST(SUM({_money('MonthlyCharges')}) AS DOUBLE) / NULLIF(COUNT({_money('MonthlyCharges')}), 0)",
    "Avg_Age": f"AVG({_int('Age')})",
    "Total_Revenue": f"CAST(SUM({_money('TotalCharges')}) AS DOUBLE)",
}

REPORT_DEFINITIONS = {
    "churn_aggregates": (["Churn"], ["Total_Customers", "Avg_Tenure", "Avg_MonthlyCharges", "Total_Revenue"]),
    "contract_type_aggregates": (["ContractType"], ["Total_Customers", "Avg_Tenure", "Total_Revenue"]),
    "internet_service_aggregates": (["InternetService"], ["Total_Customers", "Avg_MonthlyCharges", "Total_Revenue"]),
    "tech_support_aggregates": (["TechSupport"], ["Total_Customers", "Avg_Tenure", "Total_Revenue"]),
    "gender_aggregates": (["Gender"], ["Total_Customers", "Avg_Age", "Avg_Tenure", "Total_Revenue"]),
    "tenure_churn_aggregates": (["Tenure_Bucket", "Churn"], ["Total_Customers", "Avg_MonthlyCharges", "Total_Revenue"]),
}
_DIMS = ["Churn", "ContractType", "InternetService", "TechSupport", "Gender", "Tenure_Bucket"]
_ALL_MEASURES = ["Total_Customers", "Avg_Tenure", "Avg_MonthlyCharges", "Avg_Age", "Total_Revenue"]


def _report(keys: list[str], measures: list[str], source: str = "staged") -> str:
    src = f"(SELECT *, {_bucket(_int('Tenure'))} AS Tenure_Bucket FROM {source})"
    cols = ", ".join(keys + [f"{_MEASURE_SQL[m]} AS {m}" for m in measures])
    return f"SELECT {cols} FROM {src} GROUP BY {', '.join(keys)}"


def _stacked(source: str = "staged") -> str:
    parts = []
    for name, (keys, measures) in REPORT_DEFINITIONS.items():
        dims = ", ".join(d if d in keys else f"CAST(NULL AS VARCHAR) AS {d}" for d in _DIMS)
        ms = ", ".join(
            m if m in measures else f"CAST(NULL AS {'BIGINT' if m == 'Total_Customers' else 'DOUBLE'}) AS {m}"
            for m in _ALL_MEASURES
        )
        parts.append(f"SELECT '{name}' AS report, {dims}, {ms} FROM ({_report(keys, measures, source)})")
    return "\nUNION ALL\n".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CHURN_REPORT_SQL = {name: _with(STAGED_CTE) + _report(keys, ms) for name, (keys, ms) in REPORT_DEFINITIONS.items()}

REGION_CONTRACT_REPORT_SQL = _with(STAGED_CTE) + _report(
    ["Region", "ContractType"], ["Total_Customers", "Avg_Age", "Avg_Tenure", "Avg_MonthlyCharges", "Total_Revenue"]
)

_CHURN_R = f"r AS ({_report(['Churn'], REPORT_DEFINITIONS['churn_aggregates'][1])})"

CHURN_SUMMARY_DISPLAY_SQL = _with(STAGED_CTE, _CHURN_R) + """
SELECT Churn, Total_Customers,
       CASE WHEN Avg_Tenure IS NOT NULL THEN format('{:.2f}', Avg_Tenure) END AS Avg_Tenure,
       CASE WHEN Avg_MonthlyCharges IS NOT NULL THEN format('{:.2f}', Avg_MonthlyCharges) END AS Avg_MonthlyCharges,
       CASE WHEN Total_Revenue IS NOT NULL THEN format('{:,.2f}', Total_Revenue) END AS Total_Revenue
FROM r"""

TENURE_CHARGES_CHART_SQL = _with(STAGED_CTE, _CHURN_R) + """
SELECT Churn, 'Avg_Tenure' AS metric, Avg_Tenure AS value FROM r
UNION ALL SELECT Churn, 'Avg_MonthlyCharges', Avg_MonthlyCharges FROM r"""

REVENUE_CHART_SQL = _with(STAGED_CTE, _CHURN_R) + "SELECT Churn, 'Total_Revenue' AS metric, Total_Revenue AS value FROM r"

STAGED_LINES_SQL = _with(STAGED_CTE) + "SELECT * FROM staged"

STACKED_REPORTS_SQL = _with(STAGED_CTE) + _stacked()

ROW_COUNTS_SQL = "SELECT COUNT(*) AS rows_read, COUNT(*) AS rows_loaded FROM customer_extract"

_ORDER_ALL = ", ".join(f"{c} ASC NULLS FIRST" for c in ALL13)
FIRST_CHUNK_SQL = f"SELECT * FROM customer_extract ORDER BY {_ORDER_ALL} LIMIT 500"

REMAINING_AFTER_CHUNK_SQL = f"SELECT * FROM customer_extract EXCEPT ({FIRST_CHUNK_SQL})"

CSV_SURVIVORS_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in ALL13) + " FROM customer_extract"

FILLED_ID_SQL = f"SELECT CustomerID AS raw_id, CASE WHEN {_missing('CustomerID')} THEN 'Unknown' ELSE CustomerID END AS CustomerID FROM customer_extract"
MISSING_FLAGS_SQL = (
    f"SELECT CustomerID, {_missing('CustomerID')} AS CustomerID_missing, Age, {_missing('Age')} AS Age_missing "
    "FROM customer_extract"
)
EMPTINESS_SQL = "SELECT 'customer_extract' AS table_name, COUNT(*) = 0 AS empty FROM (SELECT 1 FROM customer_extract LIMIT 1)"
FILLED_AGE_SQL = f"SELECT Age AS raw_age, CASE WHEN {_missing('Age')} THEN '0' ELSE Age END AS Age FROM customer_extract"
TENURE_BANDS_SQL = f"SELECT {_int('Tenure')} AS Tenure, {_bucket(_int('Tenure'))} AS Tenure_Bucket FROM customer_extract"
ID_DIGESTS_SQL = f"SELECT CustomerID AS raw_id, {_id_digest()} AS CustomerID FROM customer_extract"
EMAIL_DIGESTS_SQL = "SELECT Email AS raw_email, sha256(Email) AS Email FROM customer_extract"
CHARGES_AS_DOUBLE_SQL = (
    f"SELECT TotalCharges AS raw_total, {_dbl('TotalCharges')} AS TotalCharges, "
    f"MonthlyCharges AS raw_monthly, {_dbl('MonthlyCharges')} AS MonthlyCharges FROM customer_extract"
)
TENURE_AGE_AS_INT_SQL = (
    "SELECT Tenure AS raw_tenure, " + _int("Tenure") + " AS Tenure, Age AS raw_age, " + _int("Age") + " AS Age "
    f"FROM (SELECT Tenure, CASE WHEN {_missing('Age')} THEN '0' ELSE Age END AS Age FROM customer_extract)"
)

_NUMERIC = {"Age", "Tenure", "MonthlyCharges", "TotalCharges"}


def _profile_row(c: str) -> str:
    blank = f"(NOT {_missing(c)} AND length({_trim(c)}) = 0)"
    unread = (
        f"COUNT(*) FILTER (WHERE NOT {_missing(c)} AND NOT {blank} AND NOT regexp_matches({_trim(c)}, {_NUM}))"
        if c in _NUMERIC
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {_missing(c)}) AS missing, "
        f"COUNT(*) FILTER (WHERE {blank}) AS blank, {unread} AS unreadable FROM customer_extract"
    )


MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(_profile_row(c) for c in ALL13)

_CATS = ["Gender", "ContractType", "InternetService", "TechSupport", "Churn", "Region"]
CATEGORY_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS lines, "
    f"COUNT(*) / (SELECT COUNT(*) FROM customer_extract) AS share FROM customer_extract GROUP BY {c}"
    for c in _CATS
)

_ALL13_LIST = ", ".join(ALL13)
REPEATED_LINES_SQL = f"""
SELECT {_id_digest()} AS CustomerID, sha256(Email) AS Email, ContractType, Churn, copies
FROM (SELECT {_ALL13_LIST}, COUNT(*) AS copies FROM customer_extract GROUP BY ALL HAVING COUNT(*) > 1)"""

CONFLICTING_IDS_SQL = f"""
SELECT sha256(CustomerID) AS CustomerID, SUM(n) AS lines, COUNT(*) AS distinct_lines,
       COUNT(DISTINCT Churn) AS churn_values
FROM (SELECT {_ALL13_LIST}, COUNT(*) AS n FROM customer_extract WHERE NOT {_missing('CustomerID')} GROUP BY ALL)
GROUP BY CustomerID HAVING COUNT(*) >= 2"""


def _bad(c: str) -> str:
    return f"(length({_trim(c)}) > 0 AND NOT regexp_matches({_trim(c)}, {_NUM}))"


QUARANTINED_LINES_SQL = f"""
SELECT {_id_digest()} AS CustomerID, CASE WHEN {_missing('Age')} THEN '0' ELSE Age END AS Age,
       Tenure, MonthlyCharges, TotalCharges, reasons
FROM (SELECT *, list_filter([
        CASE WHEN {_missing('CustomerID')} THEN 'missing_id' END,
        CASE WHEN coalesce({_bad('Age')}, false) THEN 'bad_age' END,
        CASE WHEN coalesce({_bad('Tenure')}, false) THEN 'bad_tenure' END,
        CASE WHEN coalesce({_bad('MonthlyCharges')}, false) THEN 'bad_monthly' END,
        CASE WHEN coalesce({_bad('TotalCharges')}, false) THEN 'bad_total' END], lambda x: x IS NOT NULL) AS reasons
      FROM customer_extract)
WHERE len(reasons) > 0"""

REPORT_BALANCE_SQL = _with(STAGED_CTE, f"s AS ({_stacked()})") + f"""
SELECT report, COUNT(*) AS groups, SUM(Total_Customers) AS customers, SUM(Total_Revenue) AS revenue,
       (SELECT COUNT(*) FROM staged) AS staged_rows,
       coalesce(SUM(Total_Customers) = (SELECT COUNT(*) FROM staged)
         AND abs(SUM(Total_Revenue) - (SELECT CAST(SUM({_money('TotalCharges')}) AS DOUBLE) FROM staged))
             <= 1e-9 * abs((SELECT CAST(SUM({_money('TotalCharges')}) AS DOUBLE) FROM staged)), false) AS balanced
FROM s GROUP BY report"""

_SEG_DIMS = ["ContractType", "InternetService", "TechSupport", "Gender", "Tenure_Bucket"]
SEGMENT_CHURN_RATES_SQL = _with(STAGED_CTE, f"b AS (SELECT *, {_bucket(_int('Tenure'))} AS Tenure_Bucket FROM staged)") + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS value, COUNT(*) AS customers, "
    f"COUNT(*) FILTER (WHERE Churn = 'Yes') AS churned, "
    f"COUNT(*) FILTER (WHERE Churn = 'Yes') / COUNT(*) AS churn_rate FROM b GROUP BY {d}"
    for d in _SEG_DIMS
)

CHURNED_MONTHLY_REVENUE_SQL = _with(STAGED_CTE) + f"""
SELECT ContractType, monthly_total, churned_monthly,
       CASE WHEN monthly_total <> 0 THEN churned_monthly / monthly_total END AS churned_share
FROM (SELECT ContractType,
             CAST(coalesce(SUM({_money('MonthlyCharges')}), 0) AS DOUBLE) AS monthly_total,
             CAST(coalesce(SUM({_money('MonthlyCharges')}) FILTER (WHERE Churn = 'Yes'), 0) AS DOUBLE) AS churned_monthly
      FROM staged GROUP BY ContractType)"""

CONTRACT_BY_SERVICE_COUNTS_SQL = """
SELECT ContractType,
       COUNT(*) FILTER (WHERE InternetService = 'Fiber Optic') AS fiber_optic,
       COUNT(*) FILTER (WHERE InternetService = 'DSL') AS dsl,
       COUNT(*) FILTER (WHERE InternetService = 'None') AS no_internet,
       COUNT(*) FILTER (WHERE InternetService IS NULL OR InternetService NOT IN ('Fiber Optic', 'DSL', 'None')) AS other,
       COUNT(*) AS total
FROM customer_extract GROUP BY ContractType"""

_REV = f"CAST(SUM({_money('TotalCharges')}) AS DOUBLE)"
REVENUE_SUBTOTALS_SQL = _with(STAGED_CTE) + f"""
SELECT 'detail' AS level, ContractType, InternetService, COUNT(*) AS Total_Customers, {_REV} AS Total_Revenue
FROM staged GROUP BY ContractType, InternetService
UNION ALL
SELECT 'contract', ContractType, NULL, COUNT(*), {_REV} FROM staged GROUP BY ContractType
UNION ALL
SELECT 'total', NULL, NULL, COUNT(*), {_REV} FROM staged"""

_TOP_REST = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["Age", "Gender", "Tenure", "InternetService", "TotalCharges", "TechSupport", "Churn", "Email", "Region", "Notes"]
)
TOP_BILLED_PER_CONTRACT_SQL = _with(STAGED_CTE) + f"""
SELECT ContractType, CAST(rank AS INTEGER) AS rank, CustomerID, TotalCharges, Churn
FROM (SELECT ContractType, CustomerID, t AS TotalCharges, Churn,
             row_number() OVER (PARTITION BY ContractType ORDER BY t DESC, CustomerID ASC,
                                MonthlyCharges ASC NULLS FIRST, {_TOP_REST}) AS rank
      FROM (SELECT DISTINCT *, {_dbl('TotalCharges')} AS t FROM staged)
      WHERE t IS NOT NULL AND CustomerID <> sha256('Unknown'))
WHERE rank <= 10"""

CHARGE_RATIO_OUTLIERS_SQL = _with(STAGED_CTE) + f"""
SELECT CustomerID, Tenure, MonthlyCharges, TotalCharges, ratio FROM (
  SELECT CustomerID, t AS Tenure, m AS MonthlyCharges, c AS TotalCharges, c / (m * t) AS ratio
  FROM (SELECT CustomerID, {_int('Tenure')} AS t, {_dbl('MonthlyCharges')} AS m, {_dbl('TotalCharges')} AS c FROM staged)
  WHERE t IS NOT NULL AND m IS NOT NULL AND c IS NOT NULL AND t > 0 AND m > 0)
WHERE ratio < 0.8 OR ratio > 1.2"""

CHARGE_BINS_SQL = f"""
SELECT CAST(floor(m / 10) * 10 AS DOUBLE) AS bin_start, Churn, COUNT(*) AS lines
FROM (SELECT {_dbl('MonthlyCharges')} AS m, Churn FROM customer_extract) WHERE m IS NOT NULL GROUP BY ALL"""

TENURE_MONTH_COUNTS_SQL = f"SELECT {_int('Tenure')} AS Tenure, Churn, COUNT(*) AS lines FROM customer_extract GROUP BY ALL"

SHARED_ADDRESSES_SQL = f"""
SELECT sha256(e) AS email_key, COUNT(DISTINCT CustomerID) AS customers, COUNT(*) AS lines
FROM (SELECT lower({_trim('Email')}) AS e, CustomerID FROM customer_extract
      WHERE Email IS NOT NULL AND NOT {_missing('CustomerID')})
GROUP BY e HAVING COUNT(DISTINCT CustomerID) >= 2"""

_EMAIL_RE = r"'[\p{L}0-9._%+-]+@([\p{L}0-9-]+\.)*[0-9-]*\p{L}[0-9-]*\p{L}[\p{L}0-9-]*'"
_PHONE_RE = r"'(^|[^0-9])[0-9]{3}-[0-9]{4}($|[^0-9])'"
NOTES_WITH_CONTACTS_SQL = _with(STAGED_CTE) + f"""
SELECT CustomerID, has_email, has_phone,
       regexp_replace(regexp_replace(Notes, {_EMAIL_RE}, '[email]', 'g'), {_PHONE_RE}, '\\1[phone]\\2', 'g') AS masked_notes
FROM (SELECT CustomerID, Notes, coalesce(regexp_matches(Notes, {_EMAIL_RE}), false) AS has_email,
             coalesce(regexp_matches(Notes, {_PHONE_RE}), false) AS has_phone FROM staged)
WHERE has_email OR has_phone"""

# -- change feed -----------------------------------------------------------

VERSIONS_CTE = f"""v AS (
  SELECT DISTINCT ON (seq_no) * FROM customer_updates WHERE NOT {_missing('CustomerID')} ORDER BY seq_no, file_name)"""

VERSION_INTERVALS_SQL = _with(VERSIONS_CTE) + """
SELECT sha256(CustomerID) AS CustomerID, seq_no, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(seq_no) OVER w IS NULL AS is_current,
       Churn, ContractType, Tenure, MonthlyCharges
FROM v WINDOW w AS (PARTITION BY CustomerID ORDER BY changed_at, seq_no)"""

MONTHLY_CHURN_TRANSITIONS_SQL = _with(VERSIONS_CTE) + """
SELECT CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month,
       COUNT(*) FILTER (WHERE prev = 'No' AND Churn = 'Yes') AS churned,
       COUNT(*) FILTER (WHERE prev = 'Yes' AND Churn = 'No') AS won_back,
       COUNT(DISTINCT CustomerID) AS customers
FROM (SELECT *, lag(Churn) OVER (PARTITION BY CustomerID ORDER BY changed_at, seq_no) AS prev FROM v)
GROUP BY 1"""

LATE_LINES_SQL = f"""
WITH l AS (
  SELECT u.file_name, u.seq_no, u.CustomerID, u.changed_at,
         coalesce(epoch_us(m.delivered_at), 9223372036854775807) AS d
  FROM customer_updates u LEFT JOIN delta_manifest m USING (file_name)
  WHERE NOT {_missing('u.CustomerID')})
SELECT a.file_name, a.seq_no, sha256(a.CustomerID) AS CustomerID, a.changed_at, MAX(b.changed_at) AS newer_changed_at
FROM l a JOIN l b
  ON a.CustomerID = b.CustomerID AND b.d < a.d
 AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.seq_no > a.seq_no))
GROUP BY a.file_name, a.seq_no, a.CustomerID, a.changed_at"""

CHURN_REVENUE_BY_MONTH_SQL = _with(VERSIONS_CTE) + f"""
SELECT CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month,
       COUNT(*) FILTER (WHERE prev = 'No' AND Churn = 'Yes') AS churned,
       CAST(coalesce(SUM(coalesce({_money('prev_m')}, 0)) FILTER (WHERE prev = 'No' AND Churn = 'Yes'), 0) AS DOUBLE)
         AS lost_monthly_revenue,
       COUNT(*) FILTER (WHERE prev = 'Yes' AND Churn = 'No') AS won_back,
       CAST(coalesce(SUM(coalesce({_money('MonthlyCharges')}, 0)) FILTER (WHERE prev = 'Yes' AND Churn = 'No'), 0) AS DOUBLE)
         AS regained_monthly_revenue
FROM (SELECT *, lag(Churn) OVER w AS prev, lag(MonthlyCharges) OVER w AS prev_m
      FROM v WINDOW w AS (PARTITION BY CustomerID ORDER BY changed_at, seq_no))
GROUP BY 1"""

DELIVERY_LAG_DAYS_SQL = """
SELECT m.source_system,
       CAST(floor((epoch_us(m.delivered_at) - epoch_us(u.changed_at)) / 86400000000) AS INTEGER) AS lag_days,
       COUNT(*) AS lines, COUNT(DISTINCT u.seq_no) AS changes
FROM customer_updates u JOIN delta_manifest m USING (file_name)
GROUP BY 1, 2"""

_PER_CUSTOMER = f"""per AS (
  SELECT CustomerID, COUNT(DISTINCT seq_no) AS changes, MIN(changed_at) AS first_change, MAX(changed_at) AS last_change
  FROM customer_updates WHERE NOT {_missing('CustomerID')} GROUP BY CustomerID)"""

TOP_CHANGED_CUSTOMERS_SQL = _with(_PER_CUSTOMER) + """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, sha256(CustomerID)) AS INTEGER) AS rank,
       sha256(CustomerID) AS CustomerID, changes, first_change, last_change
FROM per ORDER BY changes DESC, sha256(CustomerID) LIMIT 20"""

CHANGE_COUNT_HISTOGRAM_SQL = _with(_PER_CUSTOMER) + """
SELECT changes, COUNT(*) AS customers, COUNT(*) / (SELECT COUNT(*) FROM per) AS share FROM per GROUP BY changes"""

REPEATED_CHANGES_SQL = f"""
SELECT seq_no, COUNT(*) AS lines, COUNT(DISTINCT file_name) AS files, MIN(file_name) AS first_file,
       MAX(file_name) AS last_file, {_id_digest('MIN(CustomerID)')} AS CustomerID
FROM customer_updates GROUP BY seq_no HAVING COUNT(*) > 1"""

FILE_CHECKS_CTE = """checks AS (
  SELECT coalesce(m.file_name, s.file_name) AS file_name, m.declared_rows,
         coalesce(s.actual_rows, 0) AS actual_rows, coalesce(s.distinct_customers, 0) AS distinct_customers,
         s.first_change, s.last_change,
         CASE WHEN m.declared_rows IS NULL THEN 'no_manifest'
              WHEN m.declared_rows = 0 AND coalesce(s.actual_rows, 0) = 0 THEN 'empty'
              WHEN m.declared_rows <> coalesce(s.actual_rows, 0) THEN 'count_mismatch'
              ELSE 'ok' END AS status
  FROM delta_manifest m FULL OUTER JOIN (
    SELECT file_name, COUNT(*) AS actual_rows, COUNT(DISTINCT CustomerID) AS distinct_customers,
           MIN(changed_at) AS first_change, MAX(changed_at) AS last_change
    FROM customer_updates GROUP BY file_name) s ON m.file_name = s.file_name)"""

DELTA_FILE_CHECKS_SQL = _with(FILE_CHECKS_CTE) + "SELECT * FROM checks"

ANNOUNCED_EMPTY_FILES_SQL = """
SELECT file_name, source_system, delivered_at, declared_rows FROM delta_manifest
WHERE file_name NOT IN (SELECT file_name FROM customer_updates)"""

_CLEAN_RECORD = (
    f"{_id_digest()} AS CustomerID, CASE WHEN {_missing('Age')} THEN '0' ELSE Age END AS Age, "
    + ", ".join(RECORD)
    + ", sha256(Email) AS Email, Region"
)

HISTORY_CTE = f"""hist AS (
  SELECT seq_no, file_name, changed_at, {_CLEAN_RECORD}
  FROM (SELECT DISTINCT ON (seq_no) u.*, m.delivered_at
        FROM customer_updates u JOIN checks c ON c.file_name = u.file_name AND c.status = 'ok'
        JOIN delta_manifest m ON m.file_name = u.file_name
        ORDER BY seq_no, m.delivered_at, u.file_name))"""

ACCEPTED_CHANGE_HISTORY_SQL = _with(FILE_CHECKS_CTE, HISTORY_CTE) + "SELECT * FROM hist"

_STATE_RECORD = "Age, " + ", ".join(RECORD) + ", Email, Region"


_STATE_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in _STATE_RECORD.split(", "))


def _state(changes: str) -> str:
    return f"""latest AS (
  SELECT DISTINCT ON (CustomerID) CustomerID, seq_no, changed_at, {_STATE_RECORD}
  FROM {changes} WHERE CustomerID <> sha256('Unknown')
  ORDER BY CustomerID, changed_at DESC, seq_no DESC, file_name ASC NULLS FIRST, {_STATE_TIES}),
state AS (
  SELECT * FROM latest
  UNION ALL
  SELECT DISTINCT CustomerID, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), {_STATE_RECORD}
  FROM staged WHERE CustomerID NOT IN (SELECT CustomerID FROM latest))"""


MERGED_STATE_SQL = _with(STAGED_CTE, FILE_CHECKS_CTE, HISTORY_CTE, _state("hist")) + "SELECT * FROM state"

_COMPARED = ["Age", *RECORD, "Email", "Region"]
CHANGE_TYPE_COUNTS_SQL = _with(STAGED_CTE, FILE_CHECKS_CTE, HISTORY_CTE, _state("hist")) + f"""
, ex AS (SELECT DISTINCT CustomerID, {', '.join(_COMPARED)} FROM staged WHERE CustomerID <> sha256('Unknown')),
ap AS (SELECT CustomerID, {', '.join(_COMPARED)} FROM state WHERE seq_no IS NOT NULL),
same AS (SELECT DISTINCT ap.CustomerID FROM ap JOIN ex ON ap.CustomerID = ex.CustomerID AND
         {' AND '.join(f'ap.{c} IS NOT DISTINCT FROM ex.{c}' for c in _COMPARED)}),
typed AS (
  SELECT CustomerID, CASE WHEN CustomerID NOT IN (SELECT CustomerID FROM ex) THEN 'new'
                          WHEN CustomerID IN (SELECT CustomerID FROM same) THEN 'refreshed'
                          ELSE 'changed' END AS change_type FROM ap
  UNION ALL
  SELECT DISTINCT CustomerID, 'untouched' FROM ex WHERE CustomerID NOT IN (SELECT CustomerID FROM ap))
SELECT change_type, COUNT(DISTINCT CustomerID) AS customers FROM typed GROUP BY change_type"""

MERGED_STATE_REPORTS_SQL = _with(STAGED_CTE, FILE_CHECKS_CTE, HISTORY_CTE, _state("hist")) + _stacked("state")


def _applied(name: str, changes: str) -> str:
    """The change that stands for each customer."""
    return f"""{name} AS (SELECT DISTINCT ON (CustomerID) CustomerID, seq_no, file_name FROM {changes}
  WHERE CustomerID <> sha256('Unknown') ORDER BY CustomerID, changed_at DESC, seq_no DESC)"""


RECORDS_CHANGED_BY_WITHDRAWAL_SQL = _with(
    STAGED_CTE,
    FILE_CHECKS_CTE,
    HISTORY_CTE,
    "gone AS (SELECT file_name FROM checks WHERE status = 'ok' ORDER BY actual_rows DESC, file_name LIMIT 1)",
    HISTORY_CTE.replace("hist AS", "rest AS", 1).replace("c.status = 'ok'", "c.status = 'ok' AND c.file_name NOT IN (FROM gone)"),
    _applied("old", "hist"),
    _applied("new", "rest"),
) + """
SELECT CustomerID, old.seq_no AS old_seq_no, old.file_name AS old_file, new.seq_no AS new_seq_no, new.file_name AS new_file,
       CASE WHEN new.seq_no IS NOT NULL THEN 'change'
            WHEN CustomerID IN (SELECT CustomerID FROM staged) THEN 'extract' ELSE 'nothing' END AS restored_from
FROM old FULL JOIN new USING (CustomerID)
WHERE old.seq_no IS DISTINCT FROM new.seq_no OR old.file_name IS DISTINCT FROM new.file_name"""

DEPARTED_CUSTOMERS_SQL = _with(STAGED_CTE, FILE_CHECKS_CTE, HISTORY_CTE, _state("hist")) + """
, changes AS (SELECT CustomerID, MAX(changed_at) AS last_change, COUNT(*) AS history_rows FROM hist GROUP BY CustomerID),
customers AS (SELECT CustomerID, COUNT(*) AS staging_rows, bool_and(coalesce(Churn, '') = 'Yes') AS departed
              FROM state WHERE CustomerID <> sha256('Unknown') GROUP BY CustomerID)
SELECT CustomerID, last_change, staging_rows, coalesce(history_rows, 0) AS history_rows
FROM customers LEFT JOIN changes USING (CustomerID)
WHERE departed AND (last_change IS NULL OR last_change < (SELECT MAX(changed_at) FROM hist) - INTERVAL 2160 HOURS)"""


def _all_changes(condition: str = "TRUE") -> str:
    """Cleaned changes of all files, each in the copy of its smallest file name."""
    one_copy = "SELECT DISTINCT ON (seq_no) * FROM customer_updates ORDER BY seq_no, file_name"
    return f"allc AS (SELECT seq_no, file_name, changed_at, {_CLEAN_RECORD} FROM ({one_copy}) WHERE {condition})"


STATE_BEFORE_APRIL_SQL = _with(
    STAGED_CTE, _all_changes("changed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"), _state("allc")
) + "SELECT * FROM state"

MONTH_END_CHURN_COUNTS_SQL = _with(STAGED_CTE, _all_changes()) + """
, ends AS (SELECT CAST(d AS DATE) AS month_end,
                  CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS cutoff
           FROM (SELECT unnest([DATE '2026-01-31', DATE '2026-02-28', DATE '2026-03-31',
                                DATE '2026-04-30', DATE '2026-05-31', DATE '2026-06-30']) AS d)),
latest AS (
  SELECT DISTINCT ON (e.month_end, c.CustomerID) e.month_end, c.CustomerID, c.Churn
  FROM ends e JOIN allc c ON timezone('UTC', c.changed_at) < e.cutoff
  WHERE c.CustomerID <> sha256('Unknown')
  ORDER BY e.month_end, c.CustomerID, c.changed_at DESC, c.seq_no DESC, c.file_name,
           """ + ", ".join(f"c.{c} ASC NULLS FIRST" for c in _STATE_RECORD.split(", ")) + """),
ex AS (SELECT DISTINCT CustomerID, """ + _STATE_RECORD + """ FROM staged),
rows AS (
  SELECT month_end, Churn FROM latest
  UNION ALL
  SELECT e.month_end, x.Churn FROM ends e JOIN ex x ON NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.month_end = e.month_end AND l.CustomerID = x.CustomerID))
SELECT month_end, Churn, COUNT(*) AS customers FROM rows GROUP BY month_end, Churn"""

REVENUE_MOVES_BY_MONTH_SQL = _with(STAGED_CTE, _all_changes()) + f"""
, ends AS (SELECT unnest(range(0, 7)) AS k),
latest AS (
  SELECT DISTINCT ON (k, CustomerID) k, CustomerID, Churn, MonthlyCharges
  FROM ends JOIN allc ON k > 0 AND timezone('UTC', changed_at) < DATE '2026-01-01' + to_months(CAST(k AS INTEGER))
  WHERE CustomerID <> sha256('Unknown') ORDER BY k, CustomerID, changed_at DESC, seq_no DESC),
ex AS (SELECT DISTINCT CustomerID, {_STATE_RECORD} FROM staged),
rows AS (
  SELECT * FROM latest
  UNION ALL
  SELECT k, CustomerID, Churn, MonthlyCharges FROM ends JOIN ex x ON NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.k = ends.k AND l.CustomerID = x.CustomerID)),
charges AS (SELECT *, {_dbl('MonthlyCharges')} AS charge, Churn IS DISTINCT FROM 'Yes' AS is_active FROM rows),
c AS (SELECT k, CustomerID, COUNT(*) FILTER (is_active) AS active, COUNT(*) FILTER (is_active AND charge IS NULL) AS no_charge,
             COALESCE(SUM(charge) FILTER (is_active), 0) AS charge FROM charges GROUP BY ALL),
moves AS (
  SELECT b.k, COALESCE(a.charge, 0) AS before, b.charge AS after, b.charge - COALESCE(a.charge, 0) AS diff,
         CASE WHEN b.no_charge > 0 OR a.no_charge > 0 THEN 'unreadable' WHEN a.k IS NULL THEN 'new' WHEN b.active = 0 THEN 'churned'
              WHEN a.active = 0 THEN 'won_back' WHEN b.charge > a.charge THEN 'raised' ELSE 'lowered' END AS reason
  FROM c b LEFT JOIN c a ON a.CustomerID = b.CustomerID AND a.k = b.k - 1 WHERE b.k > 0)
SELECT last_day(CAST(DATE '2026-01-01' + to_months(CAST(k - 1 AS INTEGER)) AS DATE)) AS month_end, SUM(before) AS opening,
       """ + ", ".join(f"COALESCE(SUM(diff) FILTER (reason = '{r}'), 0) AS {r}" for r in ["new", "churned", "won_back", "raised", "lowered", "unreadable"]) + """,
       SUM(after) AS closing
FROM moves GROUP BY k"""

HEAVY_UPDATERS_SQL = f"""
SELECT sha256(CustomerID) AS CustomerID, COUNT(*) AS lines FROM customer_updates
WHERE NOT {_missing('CustomerID')} GROUP BY CustomerID
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM customer_updates)"""

STREAMED_HISTORY_SQL = f"""
SELECT seq_no, changed_at, {_CLEAN_RECORD}
FROM (SELECT DISTINCT ON (seq_no) u.* FROM customer_updates u LEFT JOIN delta_manifest m USING (file_name)
      ORDER BY seq_no, m.delivered_at NULLS LAST, file_name)"""

DAILY_CHANGE_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, COUNT(DISTINCT seq_no) AS changes,
       COUNT(DISTINCT CASE WHEN NOT {_missing('CustomerID')} THEN CustomerID END) AS customers
FROM customer_updates GROUP BY 1"""

LATEST_RECORD_CHURN_REPORT_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (CustomerID) * FROM customer_updates WHERE NOT {_missing('CustomerID')}
  ORDER BY CustomerID, changed_at DESC, seq_no DESC, Churn DESC NULLS LAST, Tenure DESC NULLS LAST,
           MonthlyCharges DESC NULLS LAST, TotalCharges DESC NULLS LAST)
SELECT Churn, {_MEASURE_SQL['Total_Customers']} AS Total_Customers, {_MEASURE_SQL['Avg_Tenure']} AS Avg_Tenure,
       {_MEASURE_SQL['Avg_MonthlyCharges']} AS Avg_MonthlyCharges, {_MEASURE_SQL['Total_Revenue']} AS Total_Revenue
FROM latest GROUP BY Churn"""


CUSTOMERS_STAYING_SQL = _with(STAGED_CTE) + f"""
, months AS (
  SELECT ContractType, tenure, COUNT(*) AS n, COUNT(*) FILTER (WHERE Churn = 'Yes') AS churned
  FROM (SELECT ContractType, Churn, {_int('Tenure')} AS tenure FROM staged WHERE Churn IN ('Yes', 'No'))
  WHERE tenure >= 0 GROUP BY ContractType, tenure),
risk AS (
  SELECT a.ContractType, a.tenure, CAST(SUM(b.n) AS BIGINT) AS at_risk, a.churned
  FROM months a JOIN months b ON a.ContractType IS NOT DISTINCT FROM b.ContractType AND b.tenure >= a.tenure
  GROUP BY a.ContractType, a.tenure, a.churned)
SELECT a.ContractType, a.tenure, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival
FROM risk a JOIN risk b ON a.ContractType IS NOT DISTINCT FROM b.ContractType AND b.tenure <= a.tenure
GROUP BY a.ContractType, a.tenure, a.at_risk, a.churned"""

LEAVERS_BY_PRICE_CHANGE_SQL = _with(VERSIONS_CTE) + f"""
, c AS (SELECT CustomerID, seq_no, changed_at, Churn, {_dbl('MonthlyCharges')} AS charge FROM v),
p AS (SELECT *, lag(Churn) OVER w AS prev_churn, lag(charge) OVER w AS prev_charge
      FROM c WINDOW w AS (PARTITION BY CustomerID ORDER BY changed_at, seq_no)),
q AS (SELECT *, CASE WHEN charge > prev_charge THEN 'rise' WHEN charge < prev_charge THEN 'fall' ELSE 'same' END AS price_change
      FROM p WHERE Churn = 'No' AND prev_churn = 'No' AND charge IS NOT NULL AND prev_charge IS NOT NULL
        AND changed_at <= (SELECT MAX(changed_at) FROM customer_updates) - INTERVAL 2160 HOURS),
left_soon AS (
  SELECT DISTINCT q.price_change, q.CustomerID FROM q JOIN c ON c.CustomerID = q.CustomerID AND c.Churn = 'Yes'
   AND (c.changed_at > q.changed_at OR (c.changed_at = q.changed_at AND c.seq_no > q.seq_no))
   AND c.changed_at <= q.changed_at + INTERVAL 2160 HOURS)
SELECT q.price_change, COUNT(DISTINCT q.CustomerID) AS customers, COUNT(DISTINCT l.CustomerID) AS churned,
       COUNT(DISTINCT l.CustomerID) / COUNT(DISTINCT q.CustomerID) AS churn_share
FROM q LEFT JOIN left_soon l ON l.price_change = q.price_change AND l.CustomerID = q.CustomerID
GROUP BY q.price_change"""

CHURN_REPORT_OF_EACH_RUN_SQL = _with(STAGED_CTE, FILE_CHECKS_CTE, HISTORY_CTE) + f"""
, runs AS (SELECT DISTINCT CAST(timezone('UTC', delivered_at) AS DATE) AS run_date FROM delta_manifest),
sent AS (SELECT h.*, CAST(timezone('UTC', m.delivered_at) AS DATE) AS day FROM hist h JOIN delta_manifest m USING (file_name)),
latest AS (
  SELECT DISTINCT ON (r.run_date, s.CustomerID) r.run_date, s.CustomerID, Churn, Tenure, MonthlyCharges, TotalCharges
  FROM runs r JOIN sent s ON s.day <= r.run_date WHERE s.CustomerID <> sha256('Unknown')
  ORDER BY r.run_date, s.CustomerID, s.changed_at DESC, s.seq_no DESC),
first_run AS (SELECT CustomerID, MIN(run_date) AS run_date FROM latest GROUP BY CustomerID),
extract_rows AS (SELECT DISTINCT CustomerID, {_STATE_RECORD} FROM staged),
rows AS (
  SELECT run_date, Churn, Tenure, MonthlyCharges, TotalCharges FROM latest
  UNION ALL
  SELECT r.run_date, x.Churn, x.Tenure, x.MonthlyCharges, x.TotalCharges
  FROM extract_rows x LEFT JOIN first_run f ON f.CustomerID = x.CustomerID
  JOIN runs r ON f.run_date IS NULL OR r.run_date < f.run_date)
SELECT run_date, Churn, {', '.join(f'{_MEASURE_SQL[m]} AS {m}' for m in REPORT_DEFINITIONS['churn_aggregates'][1])}
FROM rows GROUP BY run_date, Churn"""

SILENCES_SQL = f"""
WITH d AS (SELECT DISTINCT CustomerID, changed_at FROM customer_updates WHERE NOT {_missing('CustomerID')}),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY CustomerID ORDER BY changed_at) AS next_at FROM d)
SELECT sha256(CustomerID) AS CustomerID, changed_at AS silent_since, next_at AS silent_until FROM n
WHERE coalesce(next_at, (SELECT MAX(changed_at) FROM customer_updates)) >= changed_at + INTERVAL 1440 HOURS"""

FEED_AFTER_THIRD_FILE_SQL = """
SELECT p.feed_position, u.seq_no, u.file_name, u.changed_at, u.CustomerID, u.Age, u.Gender, u.Tenure, u.MonthlyCharges,
       u.ContractType, u.InternetService, u.TotalCharges, u.TechSupport, u.Churn, u.Email, u.Region
FROM customer_updates u JOIN (
  SELECT file_name, row_number() OVER (ORDER BY delivered_at, file_name) AS feed_position FROM delta_manifest) p
  ON p.file_name = u.file_name
WHERE p.feed_position > 3"""


REFERENCE_SQL: dict[str, str] = {
    **CHURN_REPORT_SQL,
    "segment_report": REGION_CONTRACT_REPORT_SQL,
    "churn_summary_formatted": CHURN_SUMMARY_DISPLAY_SQL,
    "tenure_charges_series": TENURE_CHARGES_CHART_SQL,
    "revenue_series": REVENUE_CHART_SQL,
    "ingest_customers": STAGED_LINES_SQL,
    "publish_reports": STACKED_REPORTS_SQL,
    "full_refresh": STACKED_REPORTS_SQL,
    "row_count": ROW_COUNTS_SQL,
    "take_chunk": FIRST_CHUNK_SQL,
    "remaining_rows": REMAINING_AFTER_CHUNK_SQL,
    "staging_store_round_trip": STAGED_LINES_SQL,
    "batched_load": STAGED_LINES_SQL,
    "csv_round_trip": CSV_SURVIVORS_SQL,
    "fill_customer_id": FILLED_ID_SQL,
    "is_missing": MISSING_FLAGS_SQL,
    "is_empty": EMPTINESS_SQL,
    "jdbc_scan": STAGED_LINES_SQL,
    "jdbc_overwrite": STACKED_REPORTS_SQL,
    "fill_age": FILLED_AGE_SQL,
    "tenure_bucket": TENURE_BANDS_SQL,
    "hash_customer_id": ID_DIGESTS_SQL,
    "hash_email": EMAIL_DIGESTS_SQL,
    "cast_charges": CHARGES_AS_DOUBLE_SQL,
    "cast_tenure_age": TENURE_AGE_AS_INT_SQL,
    "missing_value_profile": MISSING_VALUE_COUNTS_SQL,
    "category_value_inventory": CATEGORY_VALUE_COUNTS_SQL,
    "duplicate_lines": REPEATED_LINES_SQL,
    "conflicting_customer_records": CONFLICTING_IDS_SQL,
    "quarantine_bad_records": QUARANTINED_LINES_SQL,
    "report_reconciliation": REPORT_BALANCE_SQL,
    "churn_rate_by_segment": SEGMENT_CHURN_RATES_SQL,
    "revenue_at_risk": CHURNED_MONTHLY_REVENUE_SQL,
    "contract_internet_crosstab": CONTRACT_BY_SERVICE_COUNTS_SQL,
    "revenue_rollup": REVENUE_SUBTOTALS_SQL,
    "top_customers_by_revenue": TOP_BILLED_PER_CONTRACT_SQL,
    "charge_mismatch": CHARGE_RATIO_OUTLIERS_SQL,
    "monthly_charge_histogram": CHARGE_BINS_SQL,
    "tenure_distribution": TENURE_MONTH_COUNTS_SQL,
    "shared_email_customers": SHARED_ADDRESSES_SQL,
    "notes_pii_scan": NOTES_WITH_CONTACTS_SQL,
    "churn_survival_curve": CUSTOMERS_STAYING_SQL,
    "customer_version_history": VERSION_INTERVALS_SQL,
    "churn_after_price_change": LEAVERS_BY_PRICE_CHANGE_SQL,
    "report_history_backfill": CHURN_REPORT_OF_EACH_RUN_SQL,
    "churn_transitions_monthly": MONTHLY_CHURN_TRANSITIONS_SQL,
    "out_of_order_updates": LATE_LINES_SQL,
    "churned_revenue_monthly": CHURN_REVENUE_BY_MONTH_SQL,
    "delivery_lag_distribution": DELIVERY_LAG_DAYS_SQL,
    "most_updated_customers": TOP_CHANGED_CUSTOMERS_SQL,
    "update_count_distribution": CHANGE_COUNT_HISTOGRAM_SQL,
    "resent_changes": REPEATED_CHANGES_SQL,
    "validate_delta_files": DELTA_FILE_CHECKS_SQL,
    "empty_delta_files": ANNOUNCED_EMPTY_FILES_SQL,
    "ingest_delta_files": ACCEPTED_CHANGE_HISTORY_SQL,
    "upsert_customer_state": MERGED_STATE_SQL,
    "withdraw_delta_file": RECORDS_CHANGED_BY_WITHDRAWAL_SQL,
    "purge_departed_customers": DEPARTED_CUSTOMERS_SQL,
    "staging_change_summary": CHANGE_TYPE_COUNTS_SQL,
    "daily_refresh_with_deltas": MERGED_STATE_REPORTS_SQL,
    "customer_state_as_of": STATE_BEFORE_APRIL_SQL,
    "month_end_churn_snapshot": MONTH_END_CHURN_COUNTS_SQL,
    "monthly_revenue_bridge": REVENUE_MOVES_BY_MONTH_SQL,
    "approx_heavy_updaters": HEAVY_UPDATERS_SQL,
    "delta_feed_resume": FEED_AFTER_THIRD_FILE_SQL,
    "silent_customers_stream": SILENCES_SQL,
    "stream_delta_ingest": STREAMED_HISTORY_SQL,
    "daily_update_counts_stream": DAILY_CHANGE_COUNTS_SQL,
    "stream_churn_report": LATEST_RECORD_CHURN_REPORT_SQL,
}
