"""Versioned stores, term versions, kept SQL results and profile changes on small made-up rows."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabscope.operators import changes, eda, sqlguard
from tabscope.sources.tables import work_dir

EDITS = "id string, term string, definition string, formula string, pandas_example string, category string, edited_at timestamp_ntz"


def made_edits(seed: int, n: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    text = lambda: rng.choice([None, "", "a", "b", "Ä"])
    rows = [(f"t{rng.randint(0, 25)}", text(), text(), text(), text(), text(), datetime(2025, 1, 1) + timedelta(hours=rng.randint(0, 60)))
            for _ in range(n)]
    return rows + rows[:20]


def test_result_tables_keep_names_and_empty_results(spark):
    data = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    requests = spark.createDataFrame([
        (1, "SELECT n AS `a b;(c)`, s, s FROM data"), (2, "SELECT s AS data FROM data WHERE 1 = 0;"), (3, "DROP TABLE data"),
        (4, "SELECT missing FROM data"), (5, "SELECT count(*) FROM data")], "request_id int, sql_text string")
    got = sqlguard.result_tables(data, requests, work_dir(spark, "results"))
    assert sorted(tuple(r)[:5] for r in got.collect()) == [
        (1, 1, "a b;(c)", 2, 2), (1, 2, "s", 2, 1), (1, 3, "s", 2, 1), (2, 1, "data", 0, 0), (5, 1, "count(1)", 1, 1)]
    path = got.where("request_id = 1").first().path
    assert sorted(spark.read.parquet(path).collect(), key=lambda r: r.c1) == [(1, "a", "a"), (2, None, None)]


def test_exploratory_report_of_hand_worked_rows(spark):
    """x is skewed with one outlier, y = 2x, and s has 9 of 10 values alike."""
    rows = [(float(i), 2.0 * i, "b" if i == 1 else "a") for i in range(1, 10)] + [(100.0, 200.0, "a")]
    report = eda.eda_report(spark.createDataFrame(rows, "x double, y double, s string"))
    found = {r.finding: (r.subject, round(r.detail, 2)) for r in report.insights.collect()}
    skew = pd.Series([r[0] for r in rows]).skew()
    assert found == {"health": (None, 100.0), "skew": ("x", round(skew, 2)), "correlation": ("x & y", 1.0),
                     "imbalance": ("s", 90.0), "outliers": ("x", 1.0)}
    panels = report.panels
    assert [tuple(r) for r in panels.top_values.orderBy("rank").collect()] == [(1, "a", 9), (2, "b", 1)]
    assert sum(r["count"] for r in panels.histogram.collect()) == 10
    box = {r.x: r for r in panels.boxes.collect()}
    assert (box["a"].n, box["a"].median, box["a"].whisker_high, box["a"].outliers) == (9, 6.0, 9.0, 1)


def test_late_row_changes_its_month_and_the_next(spark):
    """Four months with a gap; the late row belongs to the second."""
    rows = [("2025-01", 1.0, "x"), ("2025-01", 3.0, None), ("2025-02", 0.0, "x"), ("2025-02", -0.0, "y"), ("2025-04", 5.0, "z"),
            ("2025-05", 5.0, "y")]
    run = lambda r: {(x.period, x.column_name): tuple(x)[2:] for x in changes.period_changes(
        spark.createDataFrame(r, "m string, v double, s string"), F.col("m"), ["v", "s"], ["v"]).collect()}
    before, after = run(rows), run([*rows, ("2025-02", 9.0, "z")])
    assert before["2025-01", "s"] == (None, 50.0, None, 1, None, None, None)
    assert before["2025-02", "v"] == ("2025-01", 0.0, 0.0, 1, 1, 0.0, 2.0)
    assert before["2025-04", "s"] == ("2025-02", 0.0, 0.0, 1, 1, None, None)
    assert before["2025-05", "v"] == ("2025-04", 0.0, 0.0, 1, 0, 5.0, 5.0)
    assert {period for (period, _), row in after.items() if row != before[period, _]} == {"2025-02", "2025-04"}
