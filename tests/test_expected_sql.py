"""Each job against its expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tabscope.plans import datasets
from tabscope.plans import detection as d
from tabscope.plans import modelling as m
from tabscope.plans import oversight as o
from tabscope.plans import profiling as p
from tabscope.plans import questions as q
from tabscope.plans import sql_queries as s
from tabscope.plans import testing as t

from conftest import assert_same_rows

CASES = [
    (q.row_count, q.ROW_COUNT_SQL),
    (q.global_aggregates, q.GLOBAL_AGGREGATES_SQL),
    (q.median_value, q.MEDIAN_VALUE_SQL),
    (q.conditional_rate, q.CONDITIONAL_RATE_SQL),
    (q.count_where, q.COUNT_WHERE_SQL),
    (q.filtered_aggregates, q.FILTERED_AGGREGATES_SQL),
    (q.grouped_aggregates, q.GROUPED_AGGREGATES_SQL),
    (q.distinct_count, q.DISTINCT_COUNT_SQL),
    (q.missing_count, q.MISSING_COUNT_SQL),
    (q.computed_sum, q.COMPUTED_SUM_SQL),
    (q.prefix_count, q.PREFIX_COUNT_SQL),
    (q.top_group, q.TOP_GROUP_SQL),
    (q.nth_group, q.NTH_GROUP_SQL),
    (q.most_frequent, q.MOST_FREQUENT_SQL),
    (q.top_groups, q.TOP_GROUPS_SQL),
    (q.banded_rate, q.BANDED_RATE_SQL),
    (q.average_order_value, q.AVERAGE_ORDER_VALUE_SQL),
    (q.cancellation_rate, q.CANCELLATION_RATE_SQL),
    (q.repeat_customer_ratio, q.REPEAT_CUSTOMER_RATIO_SQL),
    (q.profit_margin, q.PROFIT_MARGIN_SQL),
    (q.discount_ratio, q.DISCOUNT_RATIO_SQL),
    (q.high_value_orders, q.HIGH_VALUE_ORDERS_SQL),
    (q.return_on_sales, q.RETURN_ON_SALES_SQL),
    (q.strike_rate, q.STRIKE_RATE_SQL),
    (q.economy_rate, q.ECONOMY_RATE_SQL),
    (q.dot_ball_percentage, q.DOT_BALL_PERCENTAGE_SQL),
    (s.sql_full_join_answers, s.FULL_JOIN_ANSWERS_DUCKDB_SQL),
    (s.sql_semi_anti_join, s.SEMI_ANTI_JOIN_DUCKDB_SQL),
    (s.sql_range_join, s.RANGE_JOIN_DUCKDB_SQL),
    (s.sql_asof_match, s.ASOF_MATCH_DUCKDB_SQL),
    (s.sql_rollup_totals, s.ROLLUP_TOTALS_DUCKDB_SQL),
    (s.sql_ranking_window, s.RANKING_WINDOW_DUCKDB_SQL),
    (s.sql_moving_window, s.MOVING_WINDOW_DUCKDB_SQL),
    (s.sql_set_operations, s.SET_OPERATIONS_DUCKDB_SQL),
    (s.sql_correlated_subquery, s.CORRELATED_SUBQUERY_DUCKDB_SQL),
    (s.sql_monthly_text, s.MONTHLY_TEXT_DUCKDB_SQL),
    (s.sql_nested_values, s.NESTED_VALUES_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf, duck, job, sql):
    df = job(spark, sf)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    assert_same_rows(df.collect(), expected)

PROFILE_CASES = [
    (p.table_totals, p.TABLE_TOTALS_SQL),
    (p.duplicate_rows, p.DUPLICATE_ROWS_SQL),
    (p.quality_score, p.QUALITY_SCORE_SQL),
    (p.numeric_summary, p.NUMERIC_SUMMARY_SQL),
    (p.iqr_outliers, p.IQR_OUTLIERS_SQL),
    (p.top_categories, p.TOP_CATEGORIES_SQL),
    (p.high_correlations, p.HIGH_CORRELATIONS_SQL),
    (p.distribution_shape, p.DISTRIBUTION_SHAPE_SQL),
    (p.category_balance, p.CATEGORY_BALANCE_SQL),
    (p.top_correlations, p.TOP_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", PROFILE_CASES, ids=[c[0].__name__ for c in PROFILE_CASES])
def test_profile_job_matches_expected_sql(spark, sf, duck, job, sql):
    df = job(spark, sf)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    assert_same_rows(df.collect(), cur.fetchall())


CHART_CASES = [
    (t.crosstab, t.CROSSTAB_SQL),
    (t.bar_data, t.BAR_DATA_SQL),
    (t.count_data, t.COUNT_DATA_SQL),
    (t.line_data, t.LINE_DATA_SQL),
    (t.scatter_data, t.SCATTER_DATA_SQL),
    (t.box_data, t.BOX_DATA_SQL),
    (t.pie_data, t.PIE_DATA_SQL),
    (t.correlation_matrix, t.CORRELATION_MATRIX_SQL),
    (t.charts_by_hue, t.CHARTS_BY_HUE_SQL),
]


@pytest.mark.parametrize("job,sql", CHART_CASES, ids=[c[0].__name__ for c in CHART_CASES])
def test_chart_job_matches_expected_sql(spark, sf, duck, job, sql):
    df = job(spark, sf)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    assert_same_rows(df.collect(), cur.fetchall())


OVERSIGHT_CASES = [
    (o.scan_sensitive_text, o.SCAN_SENSITIVE_TEXT_SQL),
    (o.screen_requests, o.SCREEN_REQUESTS_SQL),
    (o.recent_audit, o.RECENT_AUDIT_SQL),
    (o.grade_answers, o.GRADE_ANSWERS_SQL),
    (o.eval_scorecard, o.EVAL_SCORECARD_SQL),
    (o.request_scorecard, o.REQUEST_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", OVERSIGHT_CASES, ids=[c[0].__name__ for c in OVERSIGHT_CASES])
def test_oversight_job_matches_expected_sql(spark, sf, duck, job, sql):
    df = job(spark, sf)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    assert_same_rows(df.collect(), cur.fetchall())


LATE_CASES = [
    (t.histogram_data, t.HISTOGRAM_DATA_SQL),
    (t.density_data, t.DENSITY_DATA_SQL),
    (m.bucket_categories, m.BUCKET_CATEGORIES_SQL),
    (o.audit_append, o.AUDIT_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", LATE_CASES, ids=[c[0].__name__ for c in LATE_CASES])
def test_binned_and_bucketed_jobs_match_expected_sql(spark, sf, duck, job, sql):
    df = job(spark, sf)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    assert_same_rows(df.collect(), cur.fetchall())


def test_profile_matches_expected_sql(spark, sf, duck):
    df = p.profile_dataset(spark, sf)
    cur = duck.execute(p.PROFILE_DATASET_SQL)
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows(df.collect(), cur.fetchall())


@pytest.mark.parametrize("job,sql", [(p.column_overview, p.COLUMN_OVERVIEW_SQL),
                                     (datasets.describe_dataset, datasets.DESCRIBE_DATASET_SQL)],
                         ids=["column_overview", "describe_dataset"])
def test_type_listing_matches_expected_sql(spark, sf, duck, job, sql):
    df = job(spark, sf)
    cur = duck.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows(df.collect(), cur.fetchall())


def test_preview_matches_expected_sql(spark, sf, duck):
    df = datasets.preview_rows(spark, sf)
    cur = duck.execute(datasets.PREVIEW_ROWS_SQL)
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows(df.collect(), cur.fetchall())


def test_range_join_reads_each_purchase_once(spark):
    day = "TIMESTAMP_NTZ'2025-06-01 10:00:00'"
    bought = spark.range(400).selectExpr("concat('A', id) AS invoice_no", "'S' AS stock_code", "7L AS customer_id",
                                         f"{day} - make_dt_interval(CAST(id AS INT)) AS invoice_date", "2L AS quantity")
    cancelled = spark.range(2).selectExpr("concat('C', id) AS invoice_no", "'S' AS stock_code", "7L AS customer_id",
                                          f"{day} - make_dt_interval(CAST(id AS INT) * 350) AS invoice_date", "-1L AS quantity")
    found = s.range_join(bought.union(cancelled))
    assert sorted((r["invoice_no"], r["purchase_lines"], r["purchase_quantity"]) for r in found.collect()) == [
        ("C0", 91, 182), ("C1", 50, 100)]
    # a frame whose start moves is summed again for every row
    assert "RangeFrame" not in found._jdf.queryExecution().toString()
