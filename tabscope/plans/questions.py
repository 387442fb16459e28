"""Everyday questions and business metrics over the uploaded datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import ask, metrics
from tabscope.sources.tables import load

DATASETS = ["invoice_lines", "store_orders", "ball_log", "passengers", "shop_txns"]


def _revenue() -> F.Column:
    return F.col("quantity").cast("double") * F.col("unit_price")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each uploaded dataset."""
    parts = [load(spark, data_dir, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in DATASETS]
    return reduce(DataFrame.unionByName, parts)


def global_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, min, max and count of invoice quantity, unit price and revenue."""
    df = load(spark, data_dir, "invoice_lines")
    return ask.measure_summary(df, {"quantity": F.col("quantity"), "unit_price": F.col("unit_price"),
                                    "revenue": _revenue()})


def median_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of passenger fare and age."""
    return ask.medians(load(spark, data_dir, "passengers"), ["Fare", "Age"])


def conditional_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival percentage per sex and overall."""
    df = load(spark, data_dir, "passengers")
    return ask.rate(df, F.col("Survived") == 1, by="Sex", label="sex").select("sex", "rows", "rate_pct")


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixes, wickets and wides in the ball-by-ball log."""
    df = load(spark, data_dir, "ball_log")
    return ask.count_where(df, {"sixes": F.col("batsman_runs") == 6, "wickets": F.col("is_wicket") == 1,
                                "wides": F.col("extras_type") == "wides"})


def filtered_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, total sales and mean profit of the West region."""
    df = load(spark, data_dir, "store_orders")
    return ask.aggregate(df, {"lines": ("count", F.lit(1)), "total_sales": ("sum", "sales"),
                              "mean_profit": ("mean", "profit")},
                         where=F.col("region") == "West")


def grouped_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, mean fare and mean age per class."""
    df = load(spark, data_dir, "passengers")
    return ask.aggregate(df, {"passengers": ("count", F.lit(1)), "mean_fare": ("mean", "Fare"),
                              "mean_age": ("mean", "Age")}, by=["Pclass"])


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct invoices, stock codes and customers."""
    return ask.distinct_counts(load(spark, data_dir, "invoice_lines"),
                               ["invoice_no", "stock_code", "customer_id"])


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct invoices, stock codes and customers."""
    return ask.approx_distinct_counts(load(spark, data_dir, "invoice_lines"),
                                      ["invoice_no", "stock_code", "customer_id"])


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of unit price and quantity with rank error under 1%."""
    return ask.approx_quantiles(load(spark, data_dir, "invoice_lines"), ["unit_price", "quantity"],
                                [0.01, 0.25, 0.5, 0.75, 0.95, 0.99])


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells of passenger age and cabin and of invoice customer and description."""
    p = ask.missing_count(load(spark, data_dir, "passengers"), ["Age", "Cabin"])
    i = ask.missing_count(load(spark, data_dir, "invoice_lines"), ["customer_id", "description"])
    return (p.select(F.lit("passengers").alias("table_name"), "column_name", "nulls")
            .unionByName(i.select(F.lit("invoice_lines").alias("table_name"), "column_name", "nulls")))


def computed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue with and without cancellation lines."""
    df = load(spark, data_dir, "invoice_lines")
    kept = ~F.col("invoice_no").startswith("C")
    return df.agg(F.sum(_revenue()).alias("revenue"),
                  F.sum(F.when(kept, _revenue())).alias("revenue_kept"))


def prefix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation lines and invoices (invoice number starting with C)."""
    df = load(spark, data_dir, "invoice_lines")
    c = F.col("invoice_no").cast("string").startswith("C")
    return df.where(c).agg(F.count(F.lit(1)).alias("lines"),
                           F.count_distinct("invoice_no").alias("invoices"))


def top_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-categories with the highest and lowest total profit."""
    return ask.top_group(load(spark, data_dir, "store_orders"), "sub_category", F.col("profit"))


def nth_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state in third place by total sales."""
    return ask.nth_group(load(spark, data_dir, "store_orders"), "state", F.col("sales"), 3)


def most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest dismissal kind and invoice country."""
    a = ask.most_frequent(load(spark, data_dir, "ball_log"), "dismissal_kind")
    b = ask.most_frequent(load(spark, data_dir, "invoice_lines"), "country")
    return (a.select(F.lit("ball_log").alias("table_name"), F.lit("dismissal_kind").alias("column_name"),
                     "mode", "count")
            .unionByName(b.select(F.lit("invoice_lines").alias("table_name"),
                                  F.lit("country").alias("column_name"), "mode", "count")))


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries with the highest revenue, with customer and invoice counts."""
    df = load(spark, data_dir, "invoice_lines")
    return ask.top_groups(df, "country", "revenue",
                          {"revenue": F.sum(_revenue()), "customers": F.count_distinct("customer_id"),
                           "invoices": F.count_distinct("invoice_no")}, 10)


AGE_BANDS = [("child", None, 12.0), ("teen", 12.0, 18.0), ("adult", 18.0, 60.0), ("senior", 60.0, None)]


def banded_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by age band and sex."""
    df = load(spark, data_dir, "passengers")
    return ask.banded_rate(df, "Age", AGE_BANDS, "Sex", F.col("Survived") == 1, by_alias="sex")


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per distinct invoice."""
    return metrics.average_order_value(load(spark, data_dir, "invoice_lines"),
                                       "quantity", "unit_price", "invoice_no")


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled invoices and lines."""
    return metrics.cancellation_rate(load(spark, data_dir, "invoice_lines"), "invoice_no")


def repeat_customer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of known customers with more than one invoice."""
    return metrics.repeat_customer_ratio(load(spark, data_dir, "invoice_lines"),
                                         "customer_id", "invoice_no")


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit margin per region and overall."""
    return metrics.profit_margin(load(spark, data_dir, "store_orders"), "profit", "sales", by="region") \
        .select("region", "sales", "profit", "margin_pct")


def discount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average discount per category and overall."""
    return metrics.discount_ratio(load(spark, data_dir, "store_orders"), "discount", by="category")


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose sales reach 1,000."""
    return metrics.high_value_orders(load(spark, data_dir, "store_orders"), "order_id", "sales", 1000.0)


def return_on_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on sales per segment and overall."""
    return metrics.return_on_sales(load(spark, data_dir, "store_orders"), "profit", "sales", by="segment")


def strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strike rate per batter."""
    return metrics.strike_rate(load(spark, data_dir, "ball_log"), "batter", "batsman_runs", "extras_type")


def economy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy rate per bowler."""
    return metrics.economy_rate(load(spark, data_dir, "ball_log"), "bowler", "total_runs", "extras_type")


def dot_ball_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot-ball share of legal balls and of all rows."""
    return metrics.dot_ball_percentage(load(spark, data_dir, "ball_log"), "total_runs", "extras_type")


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over the
# stored tables registered as views under their own names.

ROW_COUNT_SQL = """
SELECT 'invoice_lines' AS table_name, COUNT(*) AS rows FROM invoice_lines
UNION ALL SELECT 'store_orders', COUNT(*) FROM store_orders
UNION ALL SELECT 'ball_log', COUNT(*) FROM ball_log
UNION ALL SELECT 'passengers', COUNT(*) FROM passengers
UNION ALL SELECT 'shop_txns', COUNT(*) FROM shop_txns
"""

GLOBAL_AGGREGATES_SQL = """
SELECT 'quantity' AS measure, SUM(quantity)::DOUBLE AS total, AVG(quantity) AS mean,
       MIN(quantity)::DOUBLE AS min, MAX(quantity)::DOUBLE AS max, COUNT(quantity) AS count
FROM invoice_lines
UNION ALL
SELECT 'unit_price', SUM(unit_price), AVG(unit_price), MIN(unit_price), MAX(unit_price), COUNT(unit_price)
FROM invoice_lines
UNION ALL
SELECT 'revenue', SUM(quantity * unit_price), AVG(quantity * unit_price), MIN(quantity * unit_price),
       MAX(quantity * unit_price), COUNT(quantity * unit_price)
FROM invoice_lines
"""

MEDIAN_VALUE_SQL = """
SELECT 'Fare' AS column_name, quantile_cont("Fare", 0.5) AS median, COUNT("Fare") AS count FROM passengers
UNION ALL
SELECT 'Age', quantile_cont("Age", 0.5), COUNT("Age") FROM passengers
"""

CONDITIONAL_RATE_SQL = """
SELECT "Sex" AS sex, COUNT(*) AS rows,
       100.0 * AVG(CASE WHEN "Survived" = 1 THEN 1 ELSE 0 END) AS rate_pct
FROM passengers GROUP BY "Sex"
UNION ALL
SELECT NULL, COUNT(*), 100.0 * AVG(CASE WHEN "Survived" = 1 THEN 1 ELSE 0 END) FROM passengers
"""

COUNT_WHERE_SQL = """
SELECT 'sixes' AS predicate, COUNT(*) FILTER (WHERE batsman_runs = 6) AS rows FROM ball_log
UNION ALL SELECT 'wickets', COUNT(*) FILTER (WHERE is_wicket = 1) FROM ball_log
UNION ALL SELECT 'wides', COUNT(*) FILTER (WHERE extras_type = 'wides') FROM ball_log
"""

FILTERED_AGGREGATES_SQL = """
SELECT COUNT(*) AS lines, SUM(sales) AS total_sales, AVG(profit) AS mean_profit
FROM store_orders WHERE region = 'West'
"""

GROUPED_AGGREGATES_SQL = """
SELECT "Pclass", COUNT(*) AS passengers, AVG("Fare") AS mean_fare, AVG("Age") AS mean_age
FROM passengers WHERE "Pclass" IS NOT NULL GROUP BY "Pclass"
"""

DISTINCT_COUNT_SQL = """
SELECT 'invoice_no' AS column_name, COUNT(DISTINCT invoice_no) AS distinct_values FROM invoice_lines
UNION ALL SELECT 'stock_code', COUNT(DISTINCT stock_code) FROM invoice_lines
UNION ALL SELECT 'customer_id', COUNT(DISTINCT customer_id) FROM invoice_lines
"""

MISSING_COUNT_SQL = """
SELECT 'passengers' AS table_name, 'Age' AS column_name, COUNT(*) FILTER (WHERE "Age" IS NULL) AS nulls
FROM passengers
UNION ALL SELECT 'passengers', 'Cabin', COUNT(*) FILTER (WHERE "Cabin" IS NULL) FROM passengers
UNION ALL SELECT 'invoice_lines', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
UNION ALL SELECT 'invoice_lines', 'description', COUNT(*) FILTER (WHERE description IS NULL) FROM invoice_lines
"""

COMPUTED_SUM_SQL = """
SELECT SUM(quantity * unit_price) AS revenue,
       SUM(quantity * unit_price) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS revenue_kept
FROM invoice_lines
"""

PREFIX_COUNT_SQL = """
SELECT COUNT(*) AS lines, COUNT(DISTINCT invoice_no) AS invoices
FROM invoice_lines WHERE starts_with(invoice_no, 'C')
"""

TOP_GROUP_SQL = """
WITH totals AS (
  SELECT sub_category AS group_value, SUM(profit) AS total
  FROM store_orders WHERE sub_category IS NOT NULL GROUP BY sub_category
)
SELECT * FROM (SELECT 'highest' AS which, group_value, total FROM totals
               ORDER BY total DESC, group_value LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest', group_value, total FROM totals ORDER BY total ASC, group_value LIMIT 1)
"""

NTH_GROUP_SQL = """
SELECT state, SUM(sales) AS total FROM store_orders WHERE state IS NOT NULL
GROUP BY state ORDER BY total DESC, state LIMIT 1 OFFSET 2
"""

MOST_FREQUENT_SQL = """
SELECT * FROM (SELECT 'ball_log' AS table_name, 'dismissal_kind' AS column_name, dismissal_kind AS mode,
                      COUNT(*) AS count
               FROM ball_log WHERE dismissal_kind IS NOT NULL GROUP BY dismissal_kind
               ORDER BY count DESC, mode LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'invoice_lines', 'country', country, COUNT(*) AS count
               FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
               ORDER BY count DESC, country LIMIT 1)
"""

TOP_GROUPS_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(quantity * unit_price) DESC, country) AS INTEGER) AS rank,
         country, SUM(quantity * unit_price) AS revenue, COUNT(DISTINCT customer_id) AS customers,
         COUNT(DISTINCT invoice_no) AS invoices
  FROM invoice_lines GROUP BY country)
WHERE rank <= 10
"""

BANDED_RATE_SQL = """
SELECT CASE WHEN "Age" IS NULL THEN 'unknown' WHEN "Age" < 12 THEN 'child' WHEN "Age" < 18 THEN 'teen'
            WHEN "Age" < 60 THEN 'adult' ELSE 'senior' END AS band,
       "Sex" AS sex, COUNT(*) AS rows,
       100.0 * AVG(CASE WHEN "Survived" = 1 THEN 1 ELSE 0 END) AS rate_pct
FROM passengers GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_SQL = """
SELECT SUM(quantity * unit_price) AS revenue, COUNT(DISTINCT invoice_no) AS invoices,
       SUM(quantity * unit_price) / NULLIF(COUNT(DISTINCT invoice_no), 0) AS aov
FROM invoice_lines
"""

CANCELLATION_RATE_SQL = """
SELECT 100.0 * COUNT(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C'))
             / COUNT(DISTINCT invoice_no) AS invoice_rate_pct,
       100.0 * COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) / COUNT(*) AS line_rate_pct
FROM invoice_lines
"""

REPEAT_CUSTOMER_RATIO_SQL = """
WITH per AS (
  SELECT customer_id, COUNT(DISTINCT invoice_no) AS invoices
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE invoices >= 2) AS repeaters,
       100.0 * COUNT(*) FILTER (WHERE invoices >= 2) / COUNT(*) AS ratio_pct
FROM per
"""

PROFIT_MARGIN_SQL = """
SELECT region, SUM(sales) AS sales, SUM(profit) AS profit,
       CASE WHEN SUM(sales) <> 0 THEN 100.0 * SUM(profit) / SUM(sales) END AS margin_pct
FROM store_orders GROUP BY ROLLUP(region)
"""

DISCOUNT_RATIO_SQL = """
SELECT category, 100.0 * AVG(discount) AS discount_pct FROM store_orders GROUP BY ROLLUP(category)
"""

HIGH_VALUE_ORDERS_SQL = """
SELECT order_id, SUM(sales) AS total, COUNT(*) AS lines
FROM store_orders GROUP BY order_id HAVING SUM(sales) >= 1000
"""

RETURN_ON_SALES_SQL = """
SELECT segment, CASE WHEN SUM(sales) <> 0 THEN SUM(profit) / SUM(sales) END AS ros
FROM store_orders GROUP BY ROLLUP(segment)
"""

STRIKE_RATE_SQL = """
SELECT batter, SUM(batsman_runs) AS runs,
       COUNT(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides') AS balls,
       100.0 * SUM(batsman_runs) / NULLIF(COUNT(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides'), 0)
         AS strike_rate
FROM ball_log GROUP BY batter
"""

ECONOMY_RATE_SQL = """
SELECT bowler, SUM(total_runs) AS runs,
       COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS balls,
       6.0 * SUM(total_runs)
         / NULLIF(COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')), 0)
         AS economy
FROM ball_log GROUP BY bowler
"""

DOT_BALL_PERCENTAGE_SQL = """
SELECT COUNT(*) FILTER (WHERE total_runs = 0) AS dots,
       COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal,
       100.0 * COUNT(*) FILTER (WHERE total_runs = 0)
         / NULLIF(COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')), 0)
         AS dot_pct,
       100.0 * COUNT(*) FILTER (WHERE total_runs = 0) / NULLIF(COUNT(*), 0) AS dot_pct_all
FROM ball_log
"""
