"""Profiling and exploratory-analysis jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import changes, eda, profile
from tabscope.sources.tables import load, work_dir


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the invoice lines: types, missing values, distinct counts,
    numeric statistics, outliers and commonest values."""
    return profile.profile(load(spark, data_dir, "invoice_lines")).columns


def monthly_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's profile of the invoice lines against the month before: nulls, unseen values and medians."""
    lines = load(spark, data_dir, "invoice_lines")
    columns = [c for c in lines.columns if c != "invoice_date"]
    found = changes.period_changes(lines, F.date_format("invoice_date", "yyyy-MM"), columns, ["quantity", "unit_price"])
    return found.withColumnsRenamed({"period": "month", "previous_period": "previous_month"})


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count, null share and exact distinct count of each invoice-line column."""
    return profile.column_overview(load(spark, data_dir, "invoice_lines"))


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells of the invoice lines."""
    return profile.table_totals(load(spark, data_dir, "invoice_lines"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric shop-transaction column."""
    return profile.numeric_summary(load(spark, data_dir, "shop_txns"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.5-IQR outlier counts of the numeric shop-transaction columns."""
    return profile.iqr_outliers(load(spark, data_dir, "shop_txns"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five commonest values of each text column of the store orders."""
    return profile.top_categories(load(spark, data_dir, "store_orders"))


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric shop-transaction column pairs with |r| >= 0.5."""
    return profile.high_correlations(load(spark, data_dir, "shop_txns"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated invoice lines."""
    return eda.duplicate_rows(load(spark, data_dir, "invoice_lines"))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score of the invoice lines from missing cells and repeated rows."""
    return eda.quality_score(load(spark, data_dir, "invoice_lines"))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew, kurtosis and outliers of each numeric passenger column."""
    return eda.distribution_shape(load(spark, data_dir, "passengers"))


def category_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode share and cardinality of each text column of the store orders."""
    return eda.category_balance(load(spark, data_dir, "store_orders"))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five strongest store-order correlations above 0.35."""
    return eda.top_correlations(load(spark, data_dir, "store_orders"))


def ranked_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked findings on the passenger table."""
    return eda.ranked_insights(load(spark, data_dir, "passengers"))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory report on the store orders; returns its ranked findings.

    The shape and balance of the columns and the chart data are stored as tables.
    """
    report, folder = eda.eda_report(load(spark, data_dir, "store_orders")), work_dir(spark, "exploratory-report")
    for name, table in {"shape": report.shape, "balance": report.balance, "panels": report.panels.as_long()}.items():
        table.write.parquet(f"{folder}/{name}")
    return report.insights


def overview_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the four overview charts of the shop transactions, in long form."""
    return eda.overview_panels(load(spark, data_dir, "shop_txns")).as_long()


# Expected-result SQL (DuckDB dialect) for the jobs above. Several statements are
# assembled from the tables' column lists, one SELECT per column.

INVOICE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
                   "customer_id", "country"]
SHOP_NUMERIC = ["transaction_id", "customer_id", "customer_age", "quantity", "unit_price", "discount_pct",
                "total_amount", "satisfaction_score"]
PASSENGER_NUMERIC = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
ORDER_TEXT = ["order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
              "region", "product_id", "category", "sub_category", "product_name"]
ORDER_NUMERIC = ["row_id", "postal_code", "sales", "quantity", "discount", "profit"]


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


def _pairs(names):
    return [(i, a, b) for i, (a, b) in enumerate((a, b) for k, a in enumerate(names) for b in names[k + 1:])]


_NULL_CELLS = " + ".join(f'COUNT(*) FILTER (WHERE "{c}" IS NULL)' for c in INVOICE_COLUMNS)

TABLE_TOTALS_SQL = f"""
SELECT COUNT(*) AS rows, {len(INVOICE_COLUMNS)} AS columns, {_NULL_CELLS} AS missing_cells,
       CASE WHEN COUNT(*) = 0 THEN 0 ELSE 100.0 * ({_NULL_CELLS}) / (COUNT(*) * {len(INVOICE_COLUMNS)}) END
         AS missing_pct
FROM invoice_lines
"""

DUPLICATE_ROWS_SQL = """
SELECT COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows
FROM invoice_lines
"""

QUALITY_SCORE_SQL = f"""
WITH t AS (
  SELECT ROUND(100.0 * ({_NULL_CELLS}) / (COUNT(*) * {len(INVOICE_COLUMNS)}), 2) AS missing_pct,
         100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_lines))) / COUNT(*)
           AS duplicate_pct
  FROM invoice_lines
)
SELECT missing_pct, duplicate_pct,
       ROUND(100 - LEAST(2 * missing_pct, 40) - LEAST(1.5 * duplicate_pct, 30), 1) AS score
FROM t
"""

NUMERIC_SUMMARY_SQL = _union(
    f"""SELECT '{c}' AS column_name, COUNT("{c}") AS count, AVG("{c}") AS mean,
       CASE WHEN COUNT("{c}") = 1 THEN 0 ELSE STDDEV_SAMP("{c}") END AS std,
       quantile_cont("{c}", 0.5) AS median, MIN("{c}")::DOUBLE AS min, MAX("{c}")::DOUBLE AS max,
       CASE WHEN COUNT("{c}") <= 2 OR MIN("{c}") = MAX("{c}") THEN 0 ELSE skewness("{c}") END AS skew
FROM shop_txns HAVING COUNT("{c}") > 0""" for c in SHOP_NUMERIC)

IQR_OUTLIERS_SQL = _union(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT COUNT(*) FROM shop_txns WHERE "{c}" < q1 - 1.5 * (q3 - q1) OR "{c}" > q3 + 1.5 * (q3 - q1))
         AS outlier_count,
       100.0 * (SELECT COUNT(*) FROM shop_txns WHERE "{c}" < q1 - 1.5 * (q3 - q1) OR "{c}" > q3 + 1.5 * (q3 - q1))
         / n AS outlier_pct
FROM (SELECT quantile_cont("{c}", 0.25) AS q1, quantile_cont("{c}", 0.75) AS q3, COUNT("{c}") AS n
      FROM shop_txns) WHERE n > 0""" for c in SHOP_NUMERIC)

TOP_CATEGORIES_SQL = _union(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name,
         CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, "{c}") AS INTEGER) AS rank,
         "{c}" AS value, COUNT(*) AS count,
         (SELECT COUNT(DISTINCT "{c}") FROM store_orders) AS distinct_count
  FROM store_orders WHERE "{c}" IS NOT NULL GROUP BY "{c}") WHERE rank <= 5""" for c in ORDER_TEXT)

HIGH_CORRELATIONS_SQL = "SELECT * FROM (" + _union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, corr("{a}", "{b}") AS r FROM shop_txns"""
    for _, a, b in _pairs(SHOP_NUMERIC)) + ") WHERE r IS NOT NULL AND NOT isnan(r) AND abs(r) >= 0.5"

DISTRIBUTION_SHAPE_SQL = _union(
    f"""SELECT '{c}' AS column_name, AVG("{c}") AS mean,
       CASE WHEN COUNT("{c}") = 1 THEN 0 ELSE STDDEV_SAMP("{c}") END AS std,
       CASE WHEN COUNT("{c}") <= 2 OR MIN("{c}") = MAX("{c}") THEN 0 ELSE skewness("{c}") END AS skew,
       CASE WHEN COUNT("{c}") <= 3 OR MIN("{c}") = MAX("{c}") THEN 0 ELSE kurtosis("{c}") END AS kurtosis,
       (SELECT COUNT(*) FROM passengers, (SELECT quantile_cont("{c}", 0.25) AS q1,
                                                 quantile_cont("{c}", 0.75) AS q3 FROM passengers) f
        WHERE "{c}" < q1 - 1.5 * (q3 - q1) OR "{c}" > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       ABS(ROUND(CASE WHEN COUNT("{c}") <= 2 OR MIN("{c}") = MAX("{c}") THEN 0
                      ELSE skewness("{c}") END, 2)) >= 1.5 AS highly_skewed
FROM passengers HAVING COUNT("{c}") > 0""" for c in PASSENGER_NUMERIC)

CATEGORY_BALANCE_SQL = _union(
    f"""SELECT '{c}' AS column_name, COUNT(DISTINCT "{c}") AS distinct_count,
       (SELECT "{c}" FROM store_orders WHERE "{c}" IS NOT NULL GROUP BY "{c}"
        ORDER BY COUNT(*) DESC, "{c}" LIMIT 1) AS mode,
       100.0 * (SELECT COUNT(*) FROM store_orders WHERE "{c}" IS NOT NULL GROUP BY "{c}"
                ORDER BY COUNT(*) DESC, "{c}" LIMIT 1) / COUNT("{c}") AS mode_pct,
       COUNT(DISTINCT "{c}") > 50 AS high_cardinality,
       ROUND(100.0 * (SELECT COUNT(*) FROM store_orders WHERE "{c}" IS NOT NULL GROUP BY "{c}"
                      ORDER BY COUNT(*) DESC, "{c}" LIMIT 1) / COUNT("{c}"), 1) >= 85 AS imbalanced
FROM store_orders HAVING COUNT("{c}") > 0""" for c in ORDER_TEXT)

TOP_CORRELATIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(ABS(r), 3) DESC, pair) AS INTEGER) AS rank,
       column_a, column_b, r, CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction
FROM (""" + _union(
    f"""SELECT {i} AS pair, '{a}' AS column_a, '{b}' AS column_b, corr("{a}", "{b}") AS r FROM store_orders"""
    for i, a, b in _pairs(ORDER_NUMERIC)) + """)
WHERE r IS NOT NULL AND NOT isnan(r) AND ABS(r) >= 0.35
ORDER BY rank LIMIT 5
"""


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short text summary of the invoice-line profile, one line per row."""
    text = profile.profile(load(spark, data_dir, "invoice_lines")).summary
    return spark.createDataFrame(list(enumerate(text.splitlines(), start=1)), "line int, text string")


def eda_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templated briefing of the store-order exploratory report, one line per row."""
    text = eda.eda_report(load(spark, data_dir, "store_orders")).briefing
    return spark.createDataFrame(list(enumerate(text.splitlines(), start=1)), "line int, text string")

_INVOICE_NUMERIC = ["quantity", "unit_price", "customer_id"]


def _profile_row(i: int, c: str) -> str:
    nulls = f'COUNT(*) FILTER (WHERE "{c}" IS NULL)'
    head = (f"SELECT {i + 1} AS position, '{c}' AS column_name, "
            f"'{'numeric' if c in _INVOICE_NUMERIC else 'categorical'}' AS kind, {nulls} AS null_count, "
            f'100.0 * {nulls} / COUNT(*) AS null_pct, COUNT(DISTINCT "{c}") AS distinct_count, ')
    if c in _INVOICE_NUMERIC:
        return head + f"""AVG("{c}") AS mean,
       CASE WHEN COUNT("{c}") = 1 THEN 0 ELSE STDDEV_SAMP("{c}") END AS std,
       quantile_cont("{c}", 0.5) AS median, MIN("{c}")::DOUBLE AS min, MAX("{c}")::DOUBLE AS max,
       CASE WHEN COUNT("{c}") <= 2 OR MIN("{c}") = MAX("{c}") THEN 0 ELSE skewness("{c}") END AS skew,
       (SELECT COUNT(*) FROM invoice_lines, (SELECT quantile_cont("{c}", 0.25) AS q1,
                                                    quantile_cont("{c}", 0.75) AS q3 FROM invoice_lines) f
        WHERE "{c}" < q1 - 1.5 * (q3 - q1) OR "{c}" > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       CAST(NULL AS VARCHAR[]) AS top_values
FROM invoice_lines"""
    return head + f"""NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS median, NULL::DOUBLE AS min,
       NULL::DOUBLE AS max, NULL::DOUBLE AS skew, NULL::BIGINT AS outlier_count,
       (SELECT list(v ORDER BY n DESC, v) FROM (
          SELECT CAST("{c}" AS VARCHAR) AS v, COUNT(*) AS n FROM invoice_lines WHERE "{c}" IS NOT NULL
          GROUP BY 1 ORDER BY n DESC, v LIMIT 5)) AS top_values
FROM invoice_lines"""


PROFILE_DATASET_SQL = _union(_profile_row(i, c) for i, c in enumerate(INVOICE_COLUMNS))

# DuckDB type names as Spark's simple type names
_SPARK_TYPE = ("CASE typeof({c}) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
               "WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' "
               "WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
               "ELSE lower(typeof({c})) END")

COLUMN_OVERVIEW_SQL = _union(
    f"""SELECT '{c}' AS column_name, (SELECT {_SPARK_TYPE.format(c=chr(34) + c + chr(34))} FROM invoice_lines LIMIT 1)
         AS data_type,
       COUNT(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       CASE WHEN COUNT(*) = 0 THEN 0 ELSE 100.0 * COUNT(*) FILTER (WHERE "{c}" IS NULL) / COUNT(*) END AS null_pct,
       COUNT(DISTINCT "{c}") AS distinct_count FROM invoice_lines""" for c in INVOICE_COLUMNS)

_LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "unit_price", "customer_id", "country"]

MONTHLY_PROFILE_CHANGES_SQL = """
WITH cells AS (""" + "\nUNION ALL ".join(
    f"SELECT strftime(invoice_date, '%Y-%m') AS month, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST({c if c in ('quantity', 'unit_price') else 'NULL'} AS DOUBLE) AS x FROM invoice_lines" for c in _LINE_COLUMNS) + """),
months AS (SELECT month, LAG(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM cells)),
figures AS (
  SELECT month, column_name, 100.0 * COUNT(*) FILTER (WHERE value IS NULL) / COUNT(*) AS null_pct,
         COUNT(DISTINCT value) AS distinct_count, quantile_cont(x, 0.5) AS median
  FROM cells GROUP BY month, column_name
),
seen AS (SELECT DISTINCT month, column_name, value FROM cells WHERE value IS NOT NULL),
fresh AS (
  SELECT s.month, s.column_name, COUNT(*) AS new_values
  FROM seen s JOIN months m USING (month) LEFT JOIN seen b ON b.month = m.previous_month AND b.column_name = s.column_name AND b.value = s.value
  WHERE b.value IS NULL GROUP BY s.month, s.column_name
)
SELECT f.month, f.column_name, m.previous_month, f.null_pct, b.null_pct AS null_pct_before, f.distinct_count,
       CASE WHEN m.previous_month IS NOT NULL THEN COALESCE(fresh.new_values, 0) END AS new_values, f.median, b.median AS median_before
FROM figures f JOIN months m USING (month) LEFT JOIN figures b ON b.month = m.previous_month AND b.column_name = f.column_name
LEFT JOIN fresh ON fresh.month = f.month AND fresh.column_name = f.column_name
"""
