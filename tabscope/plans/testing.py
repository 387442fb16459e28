"""Hypothesis tests and chart tables over the uploaded datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import charts, stats
from tabscope.sources.tables import load


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of passenger fare between the sexes."""
    return stats.welch_t_test(load(spark, data_dir, "passengers"), "Fare", "Sex")


def normality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality of fare within each class (first 500 passengers by id)."""
    return stats.normality_check(load(spark, data_dir, "passengers"), "Fare", "Pclass", "PassengerId")


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts by sex and port of embarkation, empty cells included."""
    return stats.crosstab(load(spark, data_dir, "passengers"), "Sex", "Embarked")


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of sex and survival."""
    df = load(spark, data_dir, "passengers")
    return stats.chi_square_test(df, F.col("Sex"), F.col("Survived").cast("string"))


def anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of fare across passenger classes."""
    return stats.anova(load(spark, data_dir, "passengers"), "Fare", "Pclass")


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U test of age between the sexes."""
    return stats.mann_whitney(load(spark, data_dir, "passengers"), "Age", "Sex")


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation test of quantity and total amount."""
    return stats.pearson_test(load(spark, data_dir, "shop_txns"), "quantity", "total_amount")


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation test of unit price and total amount."""
    return stats.spearman_test(load(spark, data_dir, "shop_txns"), "unit_price", "total_amount")


def bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per region and segment with 95% intervals."""
    return charts.bar_data(load(spark, data_dir, "store_orders"), "region", "sales", hue="segment")


def count_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per category and ship mode."""
    return charts.count_data(load(spark, data_dir, "store_orders"), "category", "ship_mode")


def line_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per order date with 95% intervals."""
    return charts.line_data(load(spark, data_dir, "store_orders"), "order_date", "sales")


def scatter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete (fare, age, sex) passenger point."""
    return charts.scatter_data(load(spark, data_dir, "passengers"), "Fare", "Age", hue="Sex",
                               key="PassengerId")


def histogram_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare histogram split by sex with shared bins."""
    return charts.histogram_data(load(spark, data_dir, "passengers"), "Fare", hue="Sex")


def density_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of fare on 200 grid points."""
    return charts.density_data(load(spark, data_dir, "passengers"), "Fare")


def box_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of fare per passenger class."""
    return charts.box_data(load(spark, data_dir, "passengers"), "Pclass", "Fare")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Pearson matrix of the shop-transaction numeric columns."""
    return charts.correlation_matrix(load(spark, data_dir, "shop_txns"))


def pie_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven commonest sub-categories and their shares of those seven."""
    return charts.pie_data(load(spark, data_dir, "store_orders"), "sub_category")


def _figures(data: DataFrame, chart: str, x: Column) -> DataFrame:
    """One row for each figure of a chart by hue."""
    names = [c for c in data.columns if c not in ("hue", "x", "point")] + (["x"] if chart == "density" else [])
    label = lambda c: "sales" if c == "x" else c
    figures = F.array(*[F.struct(F.lit(label(c)).alias("measure"), F.col(c).cast("double").alias("value")) for c in names])
    return data.select(F.lit(chart).alias("chart"), "hue", x.cast("string").alias("x"), F.explode(figures).alias("f")).select("chart", "hue", "x", "f.*")


def charts_by_hue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures behind line, box and density charts of sales, split by customer segment."""
    orders = load(spark, data_dir, "store_orders")
    return (_figures(charts.line_data(orders, "order_date", "sales", hue="segment"), "line", F.col("x"))
            .union(_figures(charts.box_data(orders, "region", "sales", hue="segment"), "box", F.col("x")))
            .union(_figures(charts.density_data(orders, "sales", hue="segment"), "density", F.col("point"))))


# Expected-result SQL (DuckDB dialect) for the jobs above whose result SQL can state.

CROSSTAB_SQL = """
WITH kept AS (SELECT "Sex" AS a, "Embarked" AS b FROM passengers WHERE "Sex" IS NOT NULL AND "Embarked" IS NOT NULL)
SELECT x.a AS a_value, y.b AS b_value, (SELECT COUNT(*) FROM kept k WHERE k.a = x.a AND k.b = y.b) AS count
FROM (SELECT DISTINCT a FROM kept) x, (SELECT DISTINCT b FROM kept) y
"""

BAR_DATA_SQL = """
SELECT region AS x, segment AS hue, COUNT(sales) AS n, AVG(sales) AS mean,
       CASE WHEN COUNT(sales) >= 2 THEN AVG(sales) - 1.96 * STDDEV_SAMP(sales) / SQRT(COUNT(sales)) END AS ci_low,
       CASE WHEN COUNT(sales) >= 2 THEN AVG(sales) + 1.96 * STDDEV_SAMP(sales) / SQRT(COUNT(sales)) END AS ci_high
FROM store_orders WHERE region IS NOT NULL AND segment IS NOT NULL GROUP BY region, segment
"""

COUNT_DATA_SQL = """
SELECT category AS x, ship_mode AS hue, COUNT(*) AS count FROM store_orders
WHERE category IS NOT NULL AND ship_mode IS NOT NULL GROUP BY category, ship_mode
"""

LINE_DATA_SQL = """
SELECT order_date AS x, COUNT(sales) AS n, AVG(sales) AS mean,
       CASE WHEN COUNT(sales) >= 2 THEN AVG(sales) - 1.96 * STDDEV_SAMP(sales) / SQRT(COUNT(sales)) END AS ci_low,
       CASE WHEN COUNT(sales) >= 2 THEN AVG(sales) + 1.96 * STDDEV_SAMP(sales) / SQRT(COUNT(sales)) END AS ci_high
FROM store_orders WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY x
"""

SCATTER_DATA_SQL = """
SELECT "PassengerId", "Fare" AS x, "Age" AS y, "Sex" AS hue FROM passengers
WHERE "Fare" IS NOT NULL AND "Age" IS NOT NULL AND "Sex" IS NOT NULL
"""

BOX_DATA_SQL = """
WITH q AS (
  SELECT "Pclass" AS x, COUNT(*) AS n, quantile_cont("Fare", 0.25) AS q1, quantile_cont("Fare", 0.5) AS median,
         quantile_cont("Fare", 0.75) AS q3
  FROM passengers WHERE "Pclass" IS NOT NULL AND "Fare" IS NOT NULL GROUP BY "Pclass"
)
SELECT q.x, q.n, q.q1, q.median, q.q3,
       MIN(p."Fare") FILTER (WHERE p."Fare" >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       MAX(p."Fare") FILTER (WHERE p."Fare" <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE p."Fare" < q.q1 - 1.5 * (q.q3 - q.q1) OR p."Fare" > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM q JOIN passengers p ON p."Pclass" = q.x AND p."Fare" IS NOT NULL
GROUP BY q.x, q.n, q.q1, q.median, q.q3
"""

PIE_DATA_SQL = """
WITH top AS (
  SELECT sub_category AS value, COUNT(*) AS count FROM store_orders WHERE sub_category IS NOT NULL
  GROUP BY sub_category ORDER BY count DESC, value LIMIT 7
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count,
       100.0 * count / SUM(count) OVER () AS share
FROM top
"""

_SHOP_NUMERIC = ["transaction_id", "customer_id", "customer_age", "quantity", "unit_price", "discount_pct",
                 "total_amount", "satisfaction_score"]

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN isnan(corr("{a}", "{b}")) THEN NULL ELSE corr("{a}", "{b}") END AS r FROM shop_txns"""
    for a in _SHOP_NUMERIC for b in _SHOP_NUMERIC)

HISTOGRAM_DATA_SQL = """
WITH kept AS (SELECT "Fare" AS x, "Sex" AS hue FROM passengers WHERE "Fare" IS NOT NULL AND "Sex" IS NOT NULL),
s AS (SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, MAX(x) - MIN(x) AS rng,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM kept),
w AS (SELECT *, LEAST(rng / (log2(n) + 1), GREATEST(2 * (q3 - q1) * pow(n, -1.0 / 3), rng / sqrt(n) / 2)) AS h
      FROM s),
b AS (SELECT *, CASE WHEN rng = 0 OR h = 0 THEN 1 ELSE CAST(ceil(rng / h) AS INTEGER) END AS bins FROM w),
grid AS (SELECT CAST(i AS INTEGER) AS bin, hue, lo + (i - 1) * rng / bins AS lower, lo + i * rng / bins AS upper
         FROM b, range(1, (SELECT bins FROM b) + 1) AS r(i), (SELECT DISTINCT hue FROM kept) hs),
counted AS (
  SELECT CASE WHEN b.rng = 0 THEN 1
              ELSE CAST(LEAST(floor((k.x - b.lo) / (b.rng / b.bins)) + 1, b.bins) AS INTEGER) END AS bin,
         k.hue, COUNT(*) AS count
  FROM kept k, b GROUP BY 1, 2
)
SELECT g.bin, g.lower, g.upper, g.hue, COALESCE(c.count, 0) AS count
FROM grid g LEFT JOIN counted c ON c.bin = g.bin AND c.hue = g.hue
"""

DENSITY_DATA_SQL = """
WITH v AS (SELECT "Fare" AS x FROM passengers WHERE "Fare" IS NOT NULL),
s AS (SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, STDDEV_SAMP(x) * pow(COUNT(*), -0.2) AS h FROM v),
g AS (SELECT CAST(i + 1 AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS gx FROM s, range(0, 200) AS r(i))
SELECT g.point, g.gx AS x,
       SUM(exp(-pow((g.gx - v.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY g.point, g.gx, s.n, s.h
"""

CHARTS_BY_HUE_SQL = """
WITH o AS (SELECT order_date, region, segment AS hue, sales AS y FROM store_orders WHERE segment IS NOT NULL),
line AS (
  SELECT hue, CAST(order_date AS VARCHAR) AS x, COUNT(y) AS n, AVG(y) AS m, 1.96 * STDDEV_SAMP(y) / SQRT(COUNT(y)) AS half
  FROM o WHERE order_date IS NOT NULL GROUP BY ALL
),
q AS (
  SELECT hue, region AS x, COUNT(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
  FROM o WHERE region IS NOT NULL AND y IS NOT NULL GROUP BY ALL
),
fence AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
box AS (
  SELECT f.hue, f.x, f.n, f.q1, f.median, f.q3, MIN(o.y) FILTER (WHERE o.y >= f.lo) AS whisker_low,
         MAX(o.y) FILTER (WHERE o.y <= f.hi) AS whisker_high, COUNT(*) FILTER (WHERE o.y < f.lo OR o.y > f.hi) AS outliers
  FROM fence f JOIN o ON o.region = f.x AND o.hue = f.hue AND o.y IS NOT NULL GROUP BY ALL
),
grid AS (SELECT i + 1 AS point, lo + i * (hi - lo) / 199 AS g
         FROM (SELECT MIN(sales) AS lo, MAX(sales) AS hi FROM store_orders), range(0, 200) AS r(i)),
width AS (SELECT hue, COUNT(y) AS n, STDDEV_SAMP(y) * pow(COUNT(y), -0.2) AS h FROM o WHERE y IS NOT NULL GROUP BY hue),
density AS (
  SELECT w.hue, g.point, g.g, SUM(exp(-pow((g.g - o.y) / NULLIF(w.h, 0), 2) / 2)) / (w.n * NULLIF(w.h, 0) * sqrt(2 * pi())) AS density
  FROM width w JOIN o ON o.hue = w.hue AND o.y IS NOT NULL, grid g GROUP BY w.hue, w.n, w.h, g.point, g.g
)
SELECT 'line' AS chart, hue, x, UNNEST(['n', 'mean', 'ci_low', 'ci_high']) AS measure,
       UNNEST([CAST(n AS DOUBLE), m, CASE WHEN n >= 2 THEN m - half END, CASE WHEN n >= 2 THEN m + half END]) AS value FROM line
UNION ALL
SELECT 'box', hue, x, UNNEST(['n', 'q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'outliers']),
       UNNEST([CAST(n AS DOUBLE), q1, median, q3, whisker_low, whisker_high, CAST(outliers AS DOUBLE)]) FROM box
UNION ALL
SELECT 'density', hue, CAST(point AS VARCHAR), UNNEST(['density', 'sales']), UNNEST([density, g]) FROM density
"""
