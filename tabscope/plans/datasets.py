"""Dataset description, previews, persistence, reports and custom pandas steps."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabscope.operators import eda, metrics, profile
from tabscope.operators.udf import apply_pandas
from tabscope.sources import files, report
from tabscope.sources.tables import load, work_dir


def describe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column types of the store orders."""
    return files.describe(load(spark, data_dir, "store_orders"))


INVOICE_ORDER = ["invoice_date", "invoice_no", "stock_code", "quantity", "unit_price", "customer_id"]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 invoice lines in date order, every value as text."""
    return files.preview(load(spark, data_dir, "invoice_lines"), 20, INVOICE_ORDER)


def write_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shop transactions as CSV and return the rows read back."""
    df = load(spark, data_dir, "shop_txns")
    path = work_dir(spark, "shop-txns-csv")
    files.write_csv(df, path)
    return files.read_csv_as(spark, path, df.schema)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables for the store orders: key figures, narrative, statistics, sample."""
    df = load(spark, data_dir, "store_orders")
    quality = eda.quality_numbers(df)
    margin = metrics.profit_margin(df, "profit", "sales").first()
    kpis = {"rows": quality["rows"], "quality_score": quality["score"],
            "missing_pct": quality["missing_pct"], "duplicate_rows": quality["duplicates"],
            "total_sales": margin["sales"], "total_profit": margin["profit"],
            "margin_pct": margin["margin_pct"]}
    narrative = "\n".join([
        f"The table holds {quality['rows']:,} order lines with a health score of {quality['score']:.1f}/100.",
        f"Sales total {margin['sales']:,.2f} with profit {margin['profit']:,.2f} "
        f"({margin['margin_pct']:.2f}% margin)."])
    stats = profile.numeric_summary(df)
    return report.export_report(df, work_dir(spark, "store-orders-report"), kpis, narrative, stats, ["row_id"])


def clean_invoice_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example pandas step: tidy descriptions, flag cancellations, compute line revenue."""
    desc = pdf["description"].astype("string").str.strip().str.replace(r"\s+", " ", regex=True).str.upper()
    return pd.DataFrame({
        "invoice_no": pdf["invoice_no"],
        "stock_code": pdf["stock_code"].astype("string").str.upper(),
        "description": desc,
        "is_cancellation": pdf["invoice_no"].astype("string").str.startswith("C"),
        "revenue": pdf["quantity"].astype("float64") * pdf["unit_price"].astype("float64"),
    })


def apply_grouped_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pandas cleaning step over every batch of invoice lines."""
    df = load(spark, data_dir, "invoice_lines")
    schema = ("invoice_no string, stock_code string, description string, is_cancellation boolean, "
              "revenue double")
    return apply_pandas(df, clean_invoice_batch, schema)


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table from an upload folder of CSV files, stored as Parquet next to the work files."""
    return files.read_csv(spark, folder, output=work_dir(spark, "ingested"))


__all__ = ["describe_dataset", "preview_rows", "write_dataset_csv", "export_report",
           "apply_grouped_function", "ingest_csv_folder"]


_ORDER_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
                  "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
                  "sub_category", "product_name", "sales", "quantity", "discount", "profit"]

# Expected-result SQL (DuckDB dialect); DuckDB type names are mapped to Spark's simple names
DESCRIBE_DATASET_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i + 1} AS position, '{c}' AS column_name,
       (SELECT CASE typeof("{c}") WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                 WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                 WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof("{c}")) END
        FROM store_orders LIMIT 1) AS data_type,
       (SELECT COUNT(*) FROM store_orders) AS row_count, {len(_ORDER_COLUMNS)} AS column_count"""
    for i, c in enumerate(_ORDER_COLUMNS))

PREVIEW_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
                                        quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST)
            AS INTEGER) AS row_number,
       COALESCE(CAST(invoice_no AS VARCHAR), '') AS invoice_no, COALESCE(CAST(stock_code AS VARCHAR), '') AS stock_code,
       COALESCE(CAST(description AS VARCHAR), '') AS description, COALESCE(CAST(quantity AS VARCHAR), '') AS quantity,
       COALESCE(CAST(invoice_date AS VARCHAR), '') AS invoice_date, COALESCE(CAST(unit_price AS VARCHAR), '') AS unit_price,
       COALESCE(CAST(customer_id AS VARCHAR), '') AS customer_id, COALESCE(CAST(country AS VARCHAR), '') AS country
FROM invoice_lines
ORDER BY row_number LIMIT 20
"""
