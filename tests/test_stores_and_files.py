"""Stores written as tables, search recall, CSV files of different layouts, and model findings."""

from __future__ import annotations

import os
import random

from tabscope.operators import automl, governance
from tabscope.plans import modelling
from tabscope.sources.tables import work_dir


def _folder(spark, name: str, texts: dict[str, bytes]) -> str:
    folder = work_dir(spark, name)
    os.makedirs(folder)
    for file, text in texts.items():
        with open(os.path.join(folder, file), "wb") as fh:
            fh.write(text)
    return folder


def test_recent_events_of_a_short_log(spark):
    log = spark.createDataFrame([(1, "a"), (3, "c"), (3, "c"), (2, "b"), (None, "n")], "id long, session_id string")
    assert [r.id for r in governance.recent_audit(log, 2).collect()] == [3, 2]
    assert [r.id for r in governance.recent_audit(log).collect()] == [3, 2, 1, None]


def test_model_findings_are_written(spark):
    rows = [(i, float(i % 7), "ab"[i % 2], int(i % 2)) for i in range(200)]
    fitted = automl.train(spark.createDataFrame(rows, "k long, x double, c string, y int"), "y", ["x", "c"], ["k"])
    path = work_dir(spark, "findings")
    modelling.save_findings(fitted, path)
    top = spark.read.parquet(f"{path}/importances").orderBy("rank").collect()
    assert top[0].feature.startswith("c") and abs(sum(r.importance for r in top) - 1) < 1e-6
    pairs = spark.read.parquet(f"{path}/examples").collect()
    assert len(pairs) == 5 and all(r.actual == r.predicted and r.actual in ("0", "1") for r in pairs)


def test_classification_metrics_by_hand(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a")], "label string, prediction string")
    m = automl.classification_metrics(pred)
    # F1 of a: 0.5, of b: 0.8, of c: 0
    assert m["accuracy"] == 0.6 and abs(m["f1_weighted"] - (2 * 0.5 + 2 * 0.8) / 5) < 1e-12 and m["classes"] == ["a", "b", "c"]


def test_regression_metrics_by_hand(spark):
    m = automl.regression_metrics(spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (6.0, 5.0)], "label double, prediction double"))
    assert abs(m["mae"] - 1) < 1e-12 and abs(m["rmse"] ** 2 - 5 / 3) < 1e-12 and abs(m["r2"] - (1 - 5 / 14)) < 1e-12


def test_features_for_passenger_survival(spark, sf):
    # names that hold id, name, ticket or cabin say nothing about a passenger in general
    df = spark.read.parquet(f"{sf}/passengers.parquet")
    assert sorted(automl.select_features(df, "Survived")) == ["Age", "Embarked", "Fare", "Parch", "Pclass", "Sex", "SibSp"]


def test_one_hot_vectors_by_hand(spark):
    df = spark.createDataFrame([(1.0, "x"), (3.0, "y"), (None, "x"), (8.0, None)], "n double, c string")
    enc = automl.fit_encoding(df, ["n", "c"])
    got = sorted(tuple(r) for r in df.select(*enc.expressions()).collect())
    # the median 3 and the commonest level x stand for missing values
    assert len(enc.names()) == 3 and got == [(1.0, 1.0, 0.0), (3.0, 0.0, 1.0), (3.0, 1.0, 0.0), (8.0, 1.0, 0.0)]
