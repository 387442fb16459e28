"""Anomaly scans of the shop transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.operators import anomaly
from tabscope.sources.tables import checkpoint_root, load, work_dir

KEY = "transaction_id"


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return anomaly.anomaly_features(load(spark, data_dir, "shop_txns"), KEY)


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector features: numeric non-id columns, nulls set to the column median."""
    return _features(spark, data_dir)[0]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector features scaled to zero mean and unit population deviation."""
    feats, names = _features(spark, data_dir)
    return anomaly.standardize(feats, names).select(KEY, *names)


def _with_totals(scored: DataFrame, features: list[str], label: str) -> DataFrame:
    """The scores of a scan, after storing its totals as a table under the checkpoint folder."""
    spark = scored.sparkSession
    folder = work_dir(spark, label)
    scored = scored.checkpoint()
    anomaly.write_summary(spark, anomaly.scan_summary(scored, features), f"{folder}/totals")
    return scored


def anomaly_scan_robust_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score scan at 5% contamination; totals and features used are stored as a table."""
    feats, names = _stored_features(spark, data_dir)
    return _with_totals(anomaly.robust_zscore(feats, names).select(KEY, "score", "is_anomaly"), names, "robust-z")


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most unusual feature of each robust-z flagged transaction."""
    return anomaly.explain_anomalies(*_stored_features(spark, data_dir))


def _stored_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    checkpoint_root(spark)
    feats, names = _features(spark, data_dir)
    return feats.checkpoint(), names


def _standardized_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    feats, names = _features(spark, data_dir)
    return anomaly.with_row_ids(anomaly.standardize(feats, names)), names


def _lof_scan(spark: SparkSession, data_dir: str, slack: float, label: str) -> DataFrame:
    points, names = _standardized_points(spark, data_dir)
    lof = anomaly.local_outlier_factor(points, names, tie=KEY, k=20, slack=slack)
    scored = points.select(anomaly.ROW_ID, KEY).join(lof, anomaly.ROW_ID, "left").select(KEY, "lof", "is_anomaly")
    return _with_totals(scored, names, label)


def anomaly_scan_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local outlier factor (20 exact neighbours) scan at 5% contamination; totals are stored as a table."""
    return _lof_scan(spark, data_dir, 0.0, "lof")


def anomaly_scan_lof_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local outlier factor scan that skips cells of space which could bring only slightly nearer neighbours.

    Over 95% of the rows are within 5% of the exact factor, and over 90% of the rows
    that the exact scan flags are flagged.
    """
    return _lof_scan(spark, data_dir, 0.5, "lof-near")


def anomaly_scan_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest (100 trees of 256 rows, seed 42) scan at 5% contamination.

    Totals and the rows' two-component projection are stored as tables.
    """
    points, names = _standardized_points(spark, data_dir)
    anomaly.anomaly_projection(points, names, [KEY]).write.parquet(work_dir(spark, "isolation-forest-projection"))
    return _with_totals(anomaly.isolation_forest(points, names).select(KEY, "score", "is_anomaly"), names, "isolation-forest")


def anomaly_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal components of the standardized detector features."""
    feats, names = _stored_features(spark, data_dir)
    return anomaly.anomaly_projection(anomaly.standardize(feats, names), names, [KEY])


def detector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows, flagged percentage (2 decimals) and features of each detector."""
    feats, names = _stored_features(spark, data_dir)
    points = anomaly.with_row_ids(anomaly.standardize(feats, names))
    runs = {
        "robust_z": anomaly.robust_zscore(feats, names),
        "lof": anomaly.local_outlier_factor(points, names, tie=KEY, k=20),
        "isolation_forest": anomaly.isolation_forest(points, names),
    }
    rows = []
    for name, scored in runs.items():
        s = anomaly.scan_summary(scored, names)
        rows.append((name, s.rows, s.flagged, s.flagged_pct, s.features))
    return spark.createDataFrame(
        rows, "detector string, rows bigint, flagged bigint, flagged_pct double, features array<string>")


# Expected-result SQL (DuckDB dialect) for the expression-only detectors.

_FEATURES = ["customer_age", "quantity", "unit_price", "discount_pct", "total_amount", "satisfaction_score"]

_FILLED = "SELECT transaction_id, " + ", ".join(
    f'COALESCE(CAST("{f}" AS DOUBLE), (SELECT quantile_cont("{f}", 0.5) FROM shop_txns)) AS "{f}"'
    for f in _FEATURES) + " FROM shop_txns"

ANOMALY_FEATURES_SQL = _FILLED

STANDARDIZE_FEATURES_SQL = f"WITH f AS ({_FILLED}) SELECT transaction_id, " + ", ".join(
    f'CASE WHEN (SELECT stddev_pop("{f}") FROM f) > 0 '
    f'THEN ("{f}" - (SELECT AVG("{f}") FROM f)) / (SELECT stddev_pop("{f}") FROM f) ELSE 0.0 END AS "{f}"'
    for f in _FEATURES) + " FROM f"

_MED = ", ".join(f'(SELECT quantile_cont("{f}", 0.5) FROM f) AS m_{i}' for i, f in enumerate(_FEATURES))
_MAD = ", ".join(
    f'(SELECT COALESCE(NULLIF(quantile_cont(ABS("{f}" - p.m_{i}), 0.5), 0), 1e-6) FROM f) AS d_{i}'
    for i, f in enumerate(_FEATURES))
_Z = [f'0.6745 * ("{f}" - m_{i}) / d_{i}' for i, f in enumerate(_FEATURES)]

_SCORED = f"""
WITH f AS ({_FILLED}),
p AS (SELECT {_MED}),
pm AS (SELECT p.*, {_MAD} FROM p),
z AS (SELECT f.*, {", ".join(f"{e} AS z_{i}" for i, e in enumerate(_Z))} FROM f, pm),
s AS (SELECT *, GREATEST({", ".join(f"ABS(z_{i})" for i in range(len(_FEATURES)))}) AS score FROM z)"""

ANOMALY_SCAN_ROBUST_Z_SQL = _SCORED + """
SELECT transaction_id, score, score >= (SELECT quantile_cont(score, 0.95) FROM s) AS is_anomaly FROM s
"""

EXPLAIN_ANOMALIES_SQL = _SCORED + """
SELECT transaction_id,
  CASE """ + " ".join(f"WHEN ABS(z_{i}) = score THEN '{f}'" for i, f in enumerate(_FEATURES)) + """ END
    AS top_feature,
  CASE """ + " ".join(f"WHEN ABS(z_{i}) = score THEN z_{i}" for i in range(len(_FEATURES))) + """ END AS top_z
FROM s WHERE score >= (SELECT quantile_cont(score, 0.95) FROM s)
"""
