"""Analyst SQL over the uploaded datasets: joins, set operations, windows, rollups,
correlated subqueries, text normalisation and nested values.

Each query is plain Spark SQL; tables are bound with ``spark.sql(text, name=df)``
so no session-wide view names are created. Catalyst plans the joins: small
pre-aggregated sides broadcast on their own, large ones sort-merge, and the
as-of and range matches use keyed windows instead of emitting every
(cancel, purchase) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.sources.tables import load

FULL_JOIN_ANSWERS = """
WITH answered AS (
  SELECT question_id, COUNT(*) AS answers FROM {answers} GROUP BY question_id
)
SELECT COALESCE(q.id, a.question_id) AS question_id,
       q.dataset AS dataset,
       COALESCE(a.answers, 0) AS answers,
       q.id IS NOT NULL AS known
FROM {questions} q FULL OUTER JOIN answered a ON q.id = a.question_id
"""

SEMI_ANTI_JOIN = """
WITH customers AS (
  SELECT DISTINCT customer_id FROM {lines} WHERE customer_id IS NOT NULL
), cancellers AS (
  SELECT DISTINCT customer_id FROM {lines}
  WHERE customer_id IS NOT NULL AND startswith(invoice_no, 'C')
)
SELECT c.customer_id, TRUE AS cancelled
FROM customers c LEFT SEMI JOIN cancellers x ON c.customer_id = x.customer_id
UNION ALL
SELECT c.customer_id, FALSE AS cancelled
FROM customers c LEFT ANTI JOIN cancellers x ON c.customer_id = x.customer_id
"""

# cancelled items and purchases, shared by the range and as-of matches
_CANCELS_AND_PURCHASES = """
cancels AS (
  SELECT invoice_no, stock_code, MIN(customer_id) AS customer_id, MIN(invoice_date) AS cancel_time
  FROM {lines}
  WHERE startswith(invoice_no, 'C') AND customer_id IS NOT NULL
  GROUP BY invoice_no, stock_code
), purchases AS (
  SELECT customer_id, stock_code, invoice_date, invoice_no,
         COUNT(*) AS lines, SUM(quantity) AS quantity
  FROM {lines}
  WHERE NOT startswith(invoice_no, 'C') AND customer_id IS NOT NULL
  GROUP BY customer_id, stock_code, invoice_date, invoice_no
)"""

# Purchases up to the cancel less those up to 90 days before it: two readings of one running
# sum, so a much bought item costs no more per row than a rare one.
RANGE_JOIN = """
WITH """ + _CANCELS_AND_PURCHASES + """, events AS (
  SELECT customer_id, stock_code, invoice_date AS t, 1 AS place, 0 AS sign, lines, quantity,
         CAST(NULL AS STRING) AS invoice_no, CAST(NULL AS TIMESTAMP_NTZ) AS cancel_time
  FROM purchases WHERE invoice_date IS NOT NULL
  UNION ALL
  SELECT customer_id, stock_code, cancel_time - INTERVAL 90 DAYS, 0, -1, 0, 0, invoice_no, cancel_time
  FROM cancels WHERE cancel_time IS NOT NULL AND stock_code IS NOT NULL
  UNION ALL
  SELECT customer_id, stock_code, cancel_time, 2, 1, 0, 0, invoice_no, cancel_time
  FROM cancels WHERE cancel_time IS NOT NULL AND stock_code IS NOT NULL
), running AS (
  SELECT customer_id, stock_code, invoice_no, cancel_time, sign,
         SUM(lines) OVER w AS lines, SUM(quantity) OVER w AS quantity
  FROM events
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY t, place
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT invoice_no, stock_code, customer_id, cancel_time,
       CAST(SUM(sign * lines) AS BIGINT) AS purchase_lines,
       CAST(SUM(sign * quantity) AS BIGINT) AS purchase_quantity
FROM running WHERE sign <> 0
GROUP BY invoice_no, stock_code, customer_id, cancel_time
"""

ASOF_MATCH = """
WITH """ + _CANCELS_AND_PURCHASES + """, events AS (
  SELECT customer_id, stock_code, cancel_time AS t, 1 AS kind, invoice_no,
         CAST(NULL AS STRUCT<t: TIMESTAMP_NTZ, inv: STRING>) AS purchase
  FROM cancels
  UNION ALL
  SELECT customer_id, stock_code, invoice_date AS t, 0 AS kind, invoice_no,
         named_struct('t', invoice_date, 'inv', invoice_no) AS purchase
  FROM purchases
), matched AS (
  SELECT customer_id, stock_code, invoice_no, kind,
         LAST(purchase, TRUE) OVER (PARTITION BY customer_id, stock_code
                                    ORDER BY t, kind, invoice_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hit
  FROM events
)
SELECT invoice_no, stock_code, hit.inv AS matched_invoice_no, hit.t AS matched_time
FROM matched WHERE kind = 1
"""

ROLLUP_TOTALS = """
SELECT region, category,
       CAST(GROUPING(region) + GROUPING(category) AS INT) AS level,
       SUM(sales) AS sales, SUM(profit) AS profit, COUNT(*) AS lines
FROM {orders}
GROUP BY ROLLUP(region, category)
"""

RANKING_WINDOW = """
WITH totals AS (
  SELECT region, product_id, SUM(sales) AS sales,
         pmod(xxhash64(product_id), 64) AS salt
  FROM {orders} GROUP BY region, product_id
), local_top AS (
  SELECT * FROM (
    SELECT *, DENSE_RANK() OVER (PARTITION BY region, salt ORDER BY sales DESC) AS local_rank
    FROM totals) WHERE local_rank <= 3
)
SELECT region, product_id, sales, rank FROM (
  SELECT region, product_id, sales,
         CAST(DENSE_RANK() OVER (PARTITION BY region ORDER BY sales DESC) AS INT) AS rank
  FROM local_top) WHERE rank <= 3
"""

MOVING_WINDOW = """
WITH overs AS (
  SELECT match_id, inning, `over`, SUM(total_runs) AS runs
  FROM {balls} GROUP BY match_id, inning, `over`
)
SELECT match_id, inning, `over`, CAST(runs AS BIGINT) AS runs,
       CAST(SUM(runs) OVER (PARTITION BY match_id, inning ORDER BY `over`
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_runs,
       CAST(SUM(runs) OVER (PARTITION BY match_id, inning ORDER BY `over`
                            RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS moving_3
FROM overs
"""

SET_OPERATIONS = """
WITH sold AS (
  SELECT stock_code, year(invoice_date) AS y FROM {lines}
  WHERE NOT startswith(invoice_no, 'C') AND year(invoice_date) IN (2025, 2026)
), y25 AS (SELECT stock_code FROM sold WHERE y = 2025),
   y26 AS (SELECT stock_code FROM sold WHERE y = 2026)
SELECT stock_code, 'both' AS which FROM (SELECT * FROM y25 INTERSECT SELECT * FROM y26)
UNION ALL
SELECT stock_code, 'only_2025' AS which FROM (SELECT * FROM y25 EXCEPT SELECT * FROM y26)
UNION ALL
SELECT stock_code, 'only_2026' AS which FROM (SELECT * FROM y26 EXCEPT SELECT * FROM y25)
"""

CORRELATED_SUBQUERY = """
WITH lines AS (
  SELECT sub_category, COUNT(*) AS lines FROM {orders} GROUP BY sub_category
), above AS (
  SELECT s.sub_category, COUNT(*) AS above_average
  FROM {orders} s
  WHERE s.sales > (SELECT AVG(s2.sales) FROM {orders} s2 WHERE s2.sub_category = s.sub_category)
  GROUP BY s.sub_category
)
SELECT l.sub_category, l.lines, COALESCE(a.above_average, 0) AS above_average,
       100.0D * COALESCE(a.above_average, 0) / l.lines AS share_pct
FROM lines l LEFT JOIN above a ON l.sub_category <=> a.sub_category
"""

MONTHLY_TEXT = r"""
SELECT date_format(invoice_date, 'yyyy-MM') AS month,
       SUM(CAST(quantity AS DOUBLE) * unit_price) AS revenue,
       COUNT(*) AS lines,
       COUNT(DISTINCT description) AS raw_descriptions,
       COUNT(DISTINCT upper(trim(regexp_replace(description, '\\s+', ' ')))) AS clean_descriptions
FROM {lines}
GROUP BY date_format(invoice_date, 'yyyy-MM')
"""

NESTED_VALUES = r"""
WITH items AS (
  SELECT id, ground_truth, filter(coalesce(acceptable_strings, array()), x -> x IS NOT NULL) AS xs
  FROM {questions}
)
SELECT id,
       CAST(size(xs) AS INT) AS accepted,
       CAST(size(filter(xs, x -> x RLIKE '\\p{{Nd}}')) AS INT) AS numeric,
       try_element_at(array_sort(xs, (a, b) -> CASE
           WHEN length(a) > length(b) THEN -1 WHEN length(a) < length(b) THEN 1
           WHEN a < b THEN -1 WHEN a > b THEN 1 ELSE 0 END), 1) AS longest,
       coalesce(array_contains(xs, ground_truth), FALSE) AS truth_listed
FROM items
"""


def _sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    return spark.sql(text, **tables)


def full_join_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers per question id, keeping unknown ids and never-answered questions."""
    return _sql(answers.sparkSession, FULL_JOIN_ANSWERS, answers=answers, questions=questions)


def semi_anti_join(lines: DataFrame) -> DataFrame:
    """Known customers split into those with a cancellation and those without."""
    return _sql(lines.sparkSession, SEMI_ANTI_JOIN, lines=lines)


def range_join(lines: DataFrame) -> DataFrame:
    """Purchases of the same item by the same customer in the 90 days up to each cancellation."""
    return _sql(lines.sparkSession, RANGE_JOIN, lines=lines)


def asof_match(lines: DataFrame) -> DataFrame:
    """Latest earlier purchase of the same item by the same customer for each cancellation."""
    return _sql(lines.sparkSession, ASOF_MATCH, lines=lines)


def rollup_totals(orders: DataFrame) -> DataFrame:
    """Sales, profit and lines by region and category with subtotals and a grand total."""
    return _sql(orders.sparkSession, ROLLUP_TOTALS, orders=orders)


def ranking_window(orders: DataFrame) -> DataFrame:
    """Top three products by sales within each region, ties sharing a dense rank."""
    return _sql(orders.sparkSession, RANKING_WINDOW, orders=orders)


def moving_window(balls: DataFrame) -> DataFrame:
    """Runs per over with the running innings total and a three-over moving sum."""
    return _sql(balls.sparkSession, MOVING_WINDOW, balls=balls)


def set_operations(lines: DataFrame) -> DataFrame:
    """Stock codes sold in both years, only in 2025 or only in 2026."""
    return _sql(lines.sparkSession, SET_OPERATIONS, lines=lines)


def correlated_subquery(orders: DataFrame) -> DataFrame:
    """Per sub-category, lines selling above the sub-category's mean."""
    return _sql(orders.sparkSession, CORRELATED_SUBQUERY, orders=orders)


def monthly_text(lines: DataFrame) -> DataFrame:
    """Monthly revenue with raw and normalised description counts."""
    return _sql(lines.sparkSession, MONTHLY_TEXT, lines=lines)


def nested_values(questions: DataFrame) -> DataFrame:
    """Summary of each question's list of accepted answers."""
    return _sql(questions.sparkSession, NESTED_VALUES, questions=questions)


def sql_full_join_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_join_answers(load(spark, data_dir, "eval_answers"), load(spark, data_dir, "eval_questions"))


def sql_semi_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return semi_anti_join(load(spark, data_dir, "invoice_lines"))


def sql_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_join(load(spark, data_dir, "invoice_lines"))


def sql_asof_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof_match(load(spark, data_dir, "invoice_lines"))


def sql_rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_totals(load(spark, data_dir, "store_orders"))


def sql_ranking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_window(load(spark, data_dir, "store_orders"))


def sql_moving_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_window(load(spark, data_dir, "ball_log"))


def sql_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return set_operations(load(spark, data_dir, "invoice_lines"))


def sql_correlated_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_subquery(load(spark, data_dir, "store_orders"))


def sql_monthly_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_text(load(spark, data_dir, "invoice_lines"))


def sql_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested_values(load(spark, data_dir, "eval_questions"))


# Expected-result SQL (DuckDB dialect) for the queries above, written independently of
# the Spark text: plain joins and subqueries where the Spark version uses windows.

FULL_JOIN_ANSWERS_DUCKDB_SQL = """
SELECT COALESCE(q.id, a.question_id) AS question_id, q.dataset AS dataset,
       COUNT(a.question_id) AS answers, q.id IS NOT NULL AS known
FROM eval_questions q FULL OUTER JOIN eval_answers a ON q.id = a.question_id
GROUP BY 1, 2, 4
"""

SEMI_ANTI_JOIN_DUCKDB_SQL = """
SELECT DISTINCT customer_id,
       EXISTS (SELECT 1 FROM invoice_lines c
               WHERE c.customer_id = i.customer_id AND starts_with(c.invoice_no, 'C')) AS cancelled
FROM invoice_lines i WHERE customer_id IS NOT NULL
"""

RANGE_JOIN_DUCKDB_SQL = """
WITH cancels AS (
  SELECT invoice_no, stock_code, MIN(customer_id) AS customer_id, MIN(invoice_date) AS cancel_time
  FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND customer_id IS NOT NULL
  GROUP BY invoice_no, stock_code
)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.cancel_time,
       COUNT(p.invoice_no) AS purchase_lines, COALESCE(SUM(p.quantity), 0) AS purchase_quantity
FROM cancels c LEFT JOIN invoice_lines p
  ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code
 AND NOT starts_with(p.invoice_no, 'C')
 AND p.invoice_date BETWEEN c.cancel_time - INTERVAL 90 DAY AND c.cancel_time
GROUP BY c.invoice_no, c.stock_code, c.customer_id, c.cancel_time
"""

ASOF_MATCH_DUCKDB_SQL = """
WITH cancels AS (
  SELECT invoice_no, stock_code, MIN(customer_id) AS customer_id, MIN(invoice_date) AS cancel_time
  FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND customer_id IS NOT NULL
  GROUP BY invoice_no, stock_code
), m AS (
  SELECT c.invoice_no, c.stock_code, p.invoice_no AS pinv, p.invoice_date AS ptime,
         ROW_NUMBER() OVER (PARTITION BY c.invoice_no, c.stock_code
                            ORDER BY p.invoice_date DESC NULLS LAST, p.invoice_no DESC NULLS LAST) AS rn
  FROM cancels c LEFT JOIN invoice_lines p
    ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code
   AND NOT starts_with(p.invoice_no, 'C') AND p.invoice_date <= c.cancel_time
)
SELECT invoice_no, stock_code, pinv AS matched_invoice_no, ptime AS matched_time FROM m WHERE rn = 1
"""

ROLLUP_TOTALS_DUCKDB_SQL = """
SELECT region, category, region_cat_level AS level, sales, profit, lines FROM (
  SELECT region, category, 0 AS region_cat_level, SUM(sales) AS sales, SUM(profit) AS profit,
         COUNT(*) AS lines FROM store_orders GROUP BY region, category
  UNION ALL
  SELECT region, NULL, 1, SUM(sales), SUM(profit), COUNT(*) FROM store_orders GROUP BY region
  UNION ALL
  SELECT NULL, NULL, 2, SUM(sales), SUM(profit), COUNT(*) FROM store_orders)
"""

RANKING_WINDOW_DUCKDB_SQL = """
SELECT region, product_id, sales, rank FROM (
  SELECT region, product_id, SUM(sales) AS sales,
         CAST(DENSE_RANK() OVER (PARTITION BY region ORDER BY SUM(sales) DESC) AS INTEGER) AS rank
  FROM store_orders GROUP BY region, product_id)
WHERE rank <= 3
"""

MOVING_WINDOW_DUCKDB_SQL = """
WITH overs AS (
  SELECT match_id, inning, "over", SUM(total_runs) AS runs FROM ball_log GROUP BY match_id, inning, "over"
)
SELECT o.match_id, o.inning, o."over", o.runs,
       (SELECT SUM(p.runs) FROM overs p WHERE p.match_id = o.match_id AND p.inning = o.inning
          AND p."over" <= o."over") AS cumulative_runs,
       (SELECT SUM(p.runs) FROM overs p WHERE p.match_id = o.match_id AND p.inning = o.inning
          AND p."over" BETWEEN o."over" - 2 AND o."over") AS moving_3
FROM overs o
"""

SET_OPERATIONS_DUCKDB_SQL = """
WITH y25 AS (SELECT DISTINCT stock_code FROM invoice_lines
             WHERE NOT starts_with(invoice_no, 'C') AND year(invoice_date) = 2025),
     y26 AS (SELECT DISTINCT stock_code FROM invoice_lines
             WHERE NOT starts_with(invoice_no, 'C') AND year(invoice_date) = 2026)
SELECT COALESCE(a.stock_code, b.stock_code) AS stock_code,
       CASE WHEN a.stock_code IS NOT NULL AND b.stock_code IS NOT NULL THEN 'both'
            WHEN a.stock_code IS NOT NULL THEN 'only_2025' ELSE 'only_2026' END AS which
FROM y25 a FULL OUTER JOIN y26 b ON a.stock_code = b.stock_code
"""

CORRELATED_SUBQUERY_DUCKDB_SQL = """
SELECT sub_category, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE sales > (SELECT AVG(s2.sales) FROM store_orders s2
                                       WHERE s2.sub_category = s.sub_category)) AS above_average,
       100.0 * COUNT(*) FILTER (WHERE sales > (SELECT AVG(s2.sales) FROM store_orders s2
                                               WHERE s2.sub_category = s.sub_category)) / COUNT(*) AS share_pct
FROM store_orders s GROUP BY sub_category
"""

MONTHLY_TEXT_DUCKDB_SQL = r"""
SELECT strftime(invoice_date, '%Y-%m') AS month, SUM(quantity * unit_price) AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT description) AS raw_descriptions,
       COUNT(DISTINCT upper(trim(regexp_replace(description, '\s+', ' ', 'g')))) AS clean_descriptions
FROM invoice_lines GROUP BY 1
"""

NESTED_VALUES_DUCKDB_SQL = r"""
SELECT id,
       CAST(COALESCE(len(list_filter(acceptable_strings, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS accepted,
       CAST(COALESCE(len(list_filter(acceptable_strings, lambda x: regexp_matches(x, '\d'))), 0) AS INTEGER) AS numeric,
       (SELECT x FROM unnest(acceptable_strings) AS t(x) WHERE x IS NOT NULL
        ORDER BY length(x) DESC, x LIMIT 1) AS longest,
       COALESCE(list_contains(acceptable_strings, ground_truth), FALSE) AS truth_listed
FROM eval_questions
"""
