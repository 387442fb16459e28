"""Hypothesis tests and detectors against brute-force NumPy versions on small built rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabscope.functions import columns
from tabscope.operators import anomaly, automl, eda, stats
from tabscope.operators.neighbours import nearest
from tabscope.plans import detection, modelling, testing


def _two_groups(spark, seed=5):
    rng = random.Random(seed)
    rows = [("b" if i % 3 else "a", rng.gauss(10 if i % 3 else 12, 3)) for i in range(200)]
    rows += [("a", 12.0), ("a", 12.0), ("b", None), (None, 4.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_welch_t_test_brute_force(spark):
    rows, df = _two_groups(spark)
    out = stats.welch_t_test(df, "v", "g").first()
    a = np.array([v for g, v in rows if g == "a" and v is not None])
    b = np.array([v for g, v in rows if g == "b" and v is not None])
    va, vb = a.var(ddof=1), b.var(ddof=1)
    t = (a.mean() - b.mean()) / math.sqrt(va / len(a) + vb / len(b))
    d_f = (va / len(a) + vb / len(b)) ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    pooled = math.sqrt(((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2))
    assert out["group_1"] == "a" and out["n_1"] == len(a)
    assert out["t_statistic"] == pytest.approx(t)
    assert out["df"] == pytest.approx(d_f)
    assert out["cohens_d"] == pytest.approx((a.mean() - b.mean()) / pooled)
    assert 0 <= out["p_value"] <= 1


def test_welch_needs_two_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "g string, v double")
    with pytest.raises(ValueError):
        stats.welch_t_test(df, "v", "g")


def test_chi_square_with_and_without_yates(spark):
    # 2x2 table: a/x 10, a/y 20, b/x 30, b/y 5
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 5 + [(None, "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    out = stats.chi_square_test(df, "a", "b").first()
    obs = np.array([[10, 20], [30, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    dev = np.abs(obs - exp)
    chi2 = (((dev - np.minimum(0.5, dev)) ** 2) / exp).sum()
    assert out["chi2"] == pytest.approx(chi2) and out["dof"] == 1 and out["n"] == 65
    assert out["cramers_v"] == pytest.approx(math.sqrt(chi2 / 65))
    # 2x3 table with an empty cell: no correction, empty cell still counts
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "z")] * 7
    out = stats.chi_square_test(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()
    obs = np.array([[10, 20, 0], [30, 0, 7]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert out["chi2"] == pytest.approx(((obs - exp) ** 2 / exp).sum()) and out["dof"] == 2
    assert out["p_value"] == pytest.approx(math.exp(-out["chi2"] / 2))


def test_crosstab_includes_empty_cells(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), (None, "y"), ("b", None)]
    got = {(r["a_value"], r["b_value"]): r["count"] for r in
           stats.crosstab(spark.createDataFrame(rows, "a string, b string"), "a", "b").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("b", "y"): 0}


def test_anova_brute_force(spark):
    rng = random.Random(2)
    rows = [(g, rng.gauss(mu, 2)) for g, mu in [(1, 5), (2, 6), (3, 9)] for _ in range(40)]
    rows.append((4, None))
    out = stats.anova(spark.createDataFrame(rows, "g int, v double"), "v", "g").first()
    groups = [np.array([v for g, v in rows if g == k]) for k in (1, 2, 3)]
    allv = np.concatenate(groups)
    ssb = sum(len(x) * (x.mean() - allv.mean()) ** 2 for x in groups)
    ssw = sum(((x - x.mean()) ** 2).sum() for x in groups)
    assert out["k"] == 3 and out["n"] == 120
    assert out["f_statistic"] == pytest.approx((ssb / 2) / (ssw / 117))
    assert out["eta_squared"] == pytest.approx(ssb / (ssb + ssw))
    assert out["group_sizes"] == {"1": 40, "2": 40, "3": 40}


def test_mann_whitney_brute_force(spark):
    rows, df = _two_groups(spark, seed=9)
    rows = [(g, float(round(v))) for g, v in rows if g is not None and v is not None]
    df = spark.createDataFrame(rows, "g string, v double")
    out = stats.mann_whitney(df, "v", "g").first()
    s = pd.DataFrame(rows, columns=["g", "v"])
    s["r"] = s["v"].rank(method="average")
    n1 = (s.g == "a").sum()
    n2 = (s.g == "b").sum()
    u1 = s.loc[s.g == "a", "r"].sum() - n1 * (n1 + 1) / 2
    assert out["u_statistic"] == pytest.approx(u1)
    assert out["rank_biserial"] == pytest.approx(1 - 2 * u1 / (n1 * n2))
    t = s["v"].value_counts().to_numpy()
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (abs(u1 - n1 * n2 / 2) - 0.5) / sigma
    assert out["p_value"] == pytest.approx(2 * dist_sf(z))


def dist_sf(z):
    return 0.5 * math.erfc(z / math.sqrt(2))


def test_spearman_equals_pearson_of_ranks(spark):
    rng = random.Random(4)
    rows = [(float(rng.randrange(20)), float(rng.randrange(30))) for _ in range(300)] + [(None, 1.0)]
    out = stats.spearman_test(spark.createDataFrame(rows, "x double, y double"), "x", "y").first()
    s = pd.DataFrame([r for r in rows if r[0] is not None], columns=["x", "y"])
    rho = np.corrcoef(s.x.rank(), s.y.rank())[0, 1]
    assert out["n"] == 300 and out["rho"] == pytest.approx(rho)


def test_pearson_constant_side_is_undefined(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    out = stats.pearson_test(df, "x", "y").first()
    assert out["r"] is None and out["p_value"] is None


def test_normality_uses_first_values_in_order(spark):
    rows = [(i, 1 if i % 2 else 2, float((i * 37) % 101)) for i in range(1500)]
    out = {r["group"]: r for r in stats.normality_check(
        spark.createDataFrame(rows, "id int, g int, v double"), "v", "g", "id").collect()}
    assert out[1]["n"] == 500 and out[2]["n"] == 500
    first = [v for i, g, v in sorted(rows) if g == 1][:500]
    from tabscope.functions.distributions import shapiro_wilk
    assert out[1]["w"] == pytest.approx(shapiro_wilk(first)[0])


@pytest.mark.parametrize(("groups", "found"), [(1, "found 1"), (40, "found more")])
def test_two_sample_tests_need_two_groups(spark, groups, found):
    df = spark.createDataFrame([(f"g{i % groups}", float(i)) for i in range(80)], "g string, v double")
    for test in (stats.welch_t_test, stats.mann_whitney):
        with pytest.raises(ValueError, match=found):
            test(df, "v", "g")


def _lof_brute(x: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nn = []
    for i in range(n):
        order = sorted((j for j in range(n) if j != i), key=lambda j: (d[i, j], tie[j], j))[:k]
        nn.append(order)
    kdist = np.array([d[i, nn[i][-1]] for i in range(n)])
    lrd = np.array([1 / (np.mean([max(kdist[o], d[i, o]) for o in nn[i]]) + 1e-10) for i in range(n)])
    return np.array([np.mean([lrd[o] for o in nn[i]]) / lrd[i] for i in range(n)])


def test_lof_matches_brute_force_with_duplicates(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(150, 3))
    x[10] = x[11] = x[12] = x[13]  # repeated rows
    x[0] = [8, 8, 8]
    ids = np.arange(150)
    ids[11] = 10  # a repeated key
    pdf = pd.DataFrame({"id": ids, "f0": x[:, 0], "f1": x[:, 1], "f2": x[:, 2]})
    points = anomaly.with_row_ids(spark.createDataFrame(pdf))
    got = (points.select(anomaly.ROW_ID, "id", "f0", "f1", "f2")
           .join(anomaly.local_outlier_factor(points, ["f0", "f1", "f2"], tie="id", k=5), anomaly.ROW_ID)
           .toPandas())
    brute = _lof_brute(x, ids.astype(float), 5)
    # match rows by their coordinates (ids repeat)
    for _, r in got.iterrows():
        i = int(np.argmin(np.abs(x - r[["f0", "f1", "f2"]].to_numpy(dtype=float)).sum(axis=1)))
        assert r["lof"] == pytest.approx(brute[i], rel=1e-6)
    assert bool(got.loc[got.f0 == 8, "is_anomaly"].iloc[0])


def _lof_of(spark, x: np.ndarray, k: int, **options) -> pd.DataFrame:
    names = [f"f{i}" for i in range(x.shape[1])]
    points = anomaly.with_row_ids(spark.createDataFrame(pd.DataFrame(x, columns=names).assign(id=range(len(x)))))
    found = anomaly.local_outlier_factor(points, names, tie="id", k=k, **options)
    return points.select(anomaly.ROW_ID, "id").join(found, anomaly.ROW_ID).toPandas().set_index("id").sort_index()


def test_lof_of_crowded_places(spark):
    """More copies than neighbours in one place, far points and a constant feature."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(700, 3)), 1)
    x[:90] = x[0]
    x[100:103] = [[90, 0, 0], [-40, 3, 3], [0, 70, -70]]
    x[:, 2] = 0
    got = _lof_of(spark, x, 7)
    assert got.lof.to_numpy() == pytest.approx(_lof_brute(x, np.arange(700.0), 7), rel=1e-6)


def test_nearest_searches_many_cells(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(5000, 2)), rng.normal(size=(1000, 2)) * 30])
    points = anomaly.with_row_ids(spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"]).assign(id=range(len(x)))))
    at = {r[0]: r.id for r in points.select(anomaly.ROW_ID, "id").collect()}
    got = {at[r.rid]: r.near for r in nearest(points, ["a", "b"], 5, anomaly.ROW_ID, "id", cell_rows=500).collect()}
    assert len(got) == len(x)
    for i in range(0, len(x), 7):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        assert [n.d for n in got[i]] == pytest.approx(np.sort(d)[:5])
        assert [at[n.nid] for n in got[i]] == np.argsort(d)[:5].tolist()


def test_lof_with_slack_keeps_its_error_bound(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(6000, 4)), rng.normal(size=(200, 4)) * 6])
    exact, near = _lof_of(spark, x, 20), _lof_of(spark, x, 20, slack=0.5)
    assert (abs(near.lof / exact.lof - 1) <= 0.05).mean() >= 0.95
    assert near.is_anomaly[exact.is_anomaly].mean() >= 0.9


def test_lof_of_few_points(spark):
    got = _lof_of(spark, np.array([[0.0], [1.0], [2.0]]), 20)
    assert len(got) == 3 and got.lof.notna().all()


def test_isolation_forest_finds_planted_points(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 4))
    planted = rng.choice(2000, 40, replace=False)
    x[planted] += 9
    pdf = pd.DataFrame(x, columns=["a", "b", "c", "d"]).assign(id=range(2000))
    points = anomaly.with_row_ids(spark.createDataFrame(pdf))
    out = anomaly.isolation_forest(points, ["a", "b", "c", "d"], contamination=0.05).toPandas()
    assert len(out) == 2000
    assert out["score"].between(0, 1).all()
    assert 0.045 <= out["is_anomaly"].mean() <= 0.055
    assert out.loc[out.id.isin(planted), "is_anomaly"].mean() > 0.95
    thr = np.quantile(out["score"], 0.95)
    assert ((out["score"] > thr) == out["is_anomaly"]).all()


def test_isolation_forest_on_transactions_meets_its_checks(spark, sf):
    iso = detection.anomaly_scan_isolation_forest(spark, sf).toPandas()
    rz = detection.anomaly_scan_robust_z(spark, sf).toPandas()
    assert len(iso) == len(rz)
    assert 0.045 <= iso["is_anomaly"].mean() <= 0.055


def test_projection_against_numpy(spark, sf):
    proj = detection.anomaly_projection(spark, sf).toPandas().sort_values("transaction_id", kind="stable")
    std = detection.standardize_features(spark, sf).toPandas().sort_values("transaction_id", kind="stable")
    x = std.drop(columns=["transaction_id"]).to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    v1 = vecs[:, order[0]]
    v1 = v1 if v1[np.argmax(np.abs(v1))] > 0 else -v1
    assert proj["explained_1"].iloc[0] == pytest.approx(vals[order[0]] / vals.sum(), rel=1e-6)
    assert np.allclose(proj["pc1"].to_numpy(), x @ v1, rtol=1e-6, atol=1e-9)


def test_standardized_features_have_unit_variance(spark, sf):
    std = detection.standardize_features(spark, sf).toPandas()
    for c in std.columns[1:]:
        col = std[c].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert col.std() == pytest.approx(1.0) or np.allclose(col, 0)


def test_survival_forest_meets_quality_bar(spark, sf):
    pred = modelling.rf_classifier(spark, sf).toPandas()
    split = modelling.train_test_split(spark, sf).toPandas()
    assert set(pred.PassengerId) == set(split.loc[split.is_test, "PassengerId"])
    assert abs(split.is_test.mean() - 0.2) <= 0.01
    acc = (pred.actual == pred.predicted).mean()
    majority = pred.actual.value_counts(normalize=True).max()
    assert acc >= 0.70 and acc >= majority + 0.03
    assert ((pred.probability >= 0.5).astype(int) == pred.predicted).mean() > 0.99
    imp = modelling.feature_importance(spark, sf).toPandas()
    assert (imp.importance >= 0).all() and imp.importance.sum() <= 1 + 1e-9
    assert imp.head(3).feature.str.startswith("Sex_").any()


def test_split_is_stable_under_repartition(spark, sf):
    from tabscope.operators import automl
    from tabscope.sources.tables import load
    df = load(spark, sf, "passengers")
    a = {r[0]: r[1] for r in automl.split_flags(df, ["PassengerId"]).select("PassengerId", "is_test").collect()}
    b = {r[0]: r[1] for r in automl.split_flags(df.repartition(7), ["PassengerId"])
         .select("PassengerId", "is_test").collect()}
    assert a == b
    few = automl.split_flags(df.where("PassengerId % 3 = 0"), ["PassengerId"]).select("PassengerId", "is_test").collect()
    assert few and all(a[r[0]] == r[1] for r in few)


def test_chart_histogram_bins_cover_all_rows(spark, sf):
    hist = testing.histogram_data(spark, sf).toPandas()
    from tabscope.sources.tables import load
    df = load(spark, sf, "passengers").where("Fare IS NOT NULL AND Sex IS NOT NULL")
    assert hist["count"].sum() == df.count()
    assert hist.groupby("hue")["bin"].nunique().nunique() == 1


def test_boosted_models_meet_quality_bars(spark, sf):
    g = modelling.gbt_classifier(spark, sf).toPandas()
    assert set(g.predicted) <= {1, 2, 3}
    assert (g.actual == g.predicted).mean() >= g.actual.value_counts(normalize=True).max() + 0.10
    r = modelling.gbt_regressor(spark, sf).toPandas()
    assert np.isfinite(r.predicted).all()
    r2 = 1 - ((r.actual - r.predicted) ** 2).sum() / ((r.actual - r.actual.mean()) ** 2).sum()
    assert r2 >= 0.25


def test_profit_models_meet_quality_bars(spark, sf):
    f = modelling.rf_regressor(spark, sf).toPandas()
    r2 = 1 - ((f.actual - f.predicted) ** 2).sum() / ((f.actual - f.actual.mean()) ** 2).sum()
    assert r2 >= 0.3
    summary = modelling.auto_model_profit(spark, sf).first()
    assert summary["r2"] >= 0.3 and summary["mae"] >= 0
    assert abs(summary["test_rows"] / (summary["train_rows"] + summary["test_rows"]) - 0.2) <= 0.01


@pytest.mark.parametrize("method", ["robust_z", "lof", "isolation_forest"])
def test_detect_anomalies_end_to_end(spark, method):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    x[:12] += 10
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(txn_id=range(600))
    pdf.loc[5, "a"] = None
    res = anomaly.detect_anomalies(spark.createDataFrame(pdf), "txn_id", method=method)
    assert res.summary.rows == 600 and res.summary.features == ["a", "b", "c"]
    assert res.summary.flagged >= 12
    first = [r.txn_id for r in res.first_flagged.collect()]
    assert len(first) <= 50 and first == sorted(first)
    assert set(range(12)) - {5} <= {r.txn_id for r in res.scored.where("is_anomaly").collect()}


def test_repeated_rows_of_a_table_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(columns, "TASK_ROWS", 10)
    df = spark.range(2000).selectExpr("nullif(id % 300, 7) AS a", "nullif(concat('v', id % 300), 'v8') AS b")
    assert columns.spread(df, 2000, df.columns).rdd.getNumPartitions() == 200
    assert eda.duplicate_counts(df) == (2000, 300)


def test_lof_with_links_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(columns, "TASK_ROWS", 50)
    x = np.random.default_rng(4).normal(size=(700, 3))
    assert _lof_of(spark, x, 7).lof.to_numpy() == pytest.approx(_lof_brute(x, np.arange(700.0), 7), rel=1e-6)


def test_training_rows_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(columns, "TASK_ROWS", 20)
    df = spark.range(800).selectExpr("id AS row", "CAST(id % 40 AS DOUBLE) AS x", "CAST(id % 40 * 3 AS DOUBLE) AS y")
    fitted = automl.train(df, "y", features=["x"], key=["row"])
    assert fitted.predictions.rdd.getNumPartitions() == 40
    assert fitted.train_rows + fitted.test_rows == 800 and fitted.metrics["r2"] > 0.9
