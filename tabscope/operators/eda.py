"""Exploratory analysis: repeated rows, quality score, distribution shape, category
balance, strongest correlations, ranked findings and the overview panels."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import col, numeric_columns, spread, string_columns
from tabscope.operators import charts
from tabscope.operators.profile import TableStats, table_stats


def round_half_up(x: float | None, digits: int) -> float | None:
    """Round a float half up on its shortest decimal form (as Spark's ``round`` does)."""
    if x is None or x != x:
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def duplicate_counts(df: DataFrame) -> tuple[int, int]:
    """(rows, distinct rows), nulls equal to nulls; one shuffle.

    A task keeps its distinct rows in memory, so a large table is dealt to more tasks first.
    """
    df = spread(df, df.count(), df.columns)
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__c"))
    row = groups.agg(F.sum("__c").alias("rows"), F.count(F.lit(1)).alias("distinct")).first()
    return row["rows"] or 0, row["distinct"] or 0


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows and rows that repeat an earlier one."""
    rows, distinct = duplicate_counts(df)
    return df.sparkSession.createDataFrame([(rows, distinct, rows - distinct)],
                                           "rows bigint, distinct_rows bigint, duplicate_rows bigint")


def quality_numbers(df: DataFrame, stats: TableStats | None = None) -> dict:
    """Missing %, duplicate % and the 0-100 health score."""
    if stats is None:
        stats = table_stats(df, categorical=[], fences=False)
    rows, nulls = stats.rows, stats.nulls
    _, distinct = duplicate_counts(df)
    cols = len(df.columns)
    if not rows or not cols:
        return {"missing_pct": 0.0, "duplicate_pct": 0.0, "score": 100.0, "rows": rows,
                "duplicates": 0}
    missing = round_half_up(100.0 * sum(nulls.values()) / (rows * cols), 2)
    dup = 100.0 * (rows - distinct) / rows
    score = round_half_up(100.0 - min(2.0 * missing, 40.0) - min(1.5 * dup, 30.0), 1)
    return {"missing_pct": missing, "duplicate_pct": dup, "score": score, "rows": rows,
            "duplicates": rows - distinct}


def quality_score(df: DataFrame) -> DataFrame:
    """One row: missing %, duplicate % and ``100 - min(2 missing, 40) - min(1.5 dup, 30)``."""
    q = quality_numbers(df)
    return df.sparkSession.createDataFrame(
        [(q["missing_pct"], q["duplicate_pct"], q["score"])],
        "missing_pct double, duplicate_pct double, score double")


def shape_rows(df: DataFrame, stats: TableStats | None = None) -> list[dict]:
    """Per numeric column with values: moments, outliers and the highly-skewed flag."""
    if stats is None:
        stats = table_stats(df, categorical=[])
    out = []
    for n in stats.numeric:
        m = stats.moments[n]
        if not m["count"]:
            continue
        skew = m["skew"]
        out.append({"column_name": n, "mean": m["mean"], "std": m["std"], "skew": skew,
                    "kurtosis": m["kurtosis"], "outlier_count": stats.fences[n]["outliers"],
                    "highly_skewed": abs(round_half_up(skew, 2)) >= 1.5})
    return out


def distribution_shape(df: DataFrame) -> DataFrame:
    """Skew, excess kurtosis and 1.5-IQR outliers per numeric column."""
    rows = shape_rows(df)
    return df.sparkSession.createDataFrame(
        [(r["column_name"], r["mean"], r["std"], r["skew"], r["kurtosis"], r["outlier_count"],
          r["highly_skewed"]) for r in rows],
        "column_name string, mean double, std double, skew double, kurtosis double, "
        "outlier_count bigint, highly_skewed boolean")


def balance_rows(df: DataFrame, stats: TableStats | None = None) -> list[dict]:
    """Per string column with values: distinct count, mode (smallest on ties), mode share."""
    names = string_columns(df)
    if not names:
        return []
    if stats is None:
        stats = table_stats(df, categorical=names, fences=False)
    out = []
    for n in names:
        c = stats.categories.get(n)
        if c is None:
            continue
        pct = 100.0 * c["mode_count"] / c["nonnull"]
        out.append({"column_name": n, "distinct_count": c["distinct"], "mode": c["mode"],
                    "mode_pct": pct, "high_cardinality": c["distinct"] > 50,
                    "imbalanced": round_half_up(pct, 1) >= 85.0})
    return out


def category_balance(df: DataFrame) -> DataFrame:
    """Per string column: distinct count, mode and its share, cardinality and imbalance flags."""
    rows = balance_rows(df)
    return df.sparkSession.createDataFrame(
        [(r["column_name"], r["distinct_count"], r["mode"], r["mode_pct"], r["high_cardinality"],
          r["imbalanced"]) for r in rows],
        "column_name string, distinct_count bigint, mode string, mode_pct double, "
        "high_cardinality boolean, imbalanced boolean")


def strongest_pairs(df: DataFrame, threshold: float = 0.35, k: int = 5,
                    stats: TableStats | None = None) -> list[tuple]:
    """Pairs with |r| >= threshold, by |r| at 3 decimals descending, ties in pair order."""
    if stats is None:
        stats = table_stats(df, categorical=[], fences=False, pairs=True)
    pairs = [(i, a, b, r) for i, (a, b, r) in enumerate(stats.pairs) if r is not None and abs(r) >= threshold]
    pairs.sort(key=lambda p: (-round_half_up(abs(p[3]), 3), p[0]))
    return [(a, b, r) for _, a, b, r in pairs[:k]]


def top_correlations(df: DataFrame, threshold: float = 0.35, k: int = 5) -> DataFrame:
    """The k strongest correlations above the threshold, labelled Positive or Negative."""
    rows = [(i + 1, a, b, r, "Positive" if r > 0 else "Negative")
            for i, (a, b, r) in enumerate(strongest_pairs(df, threshold, k))]
    return df.sparkSession.createDataFrame(
        rows, "rank int, column_a string, column_b string, r double, direction string")


INSIGHT_SCHEMA = "rank int, finding string, subject string, detail double"


def insight_rows(quality: dict, shapes: list[dict], pairs: list[tuple],
                 balance: list[dict]) -> list[tuple]:
    """Up to five findings in fixed order: health, skew, correlation, imbalance, outliers."""
    found = [("health", None, float(quality["score"]))]
    skewed = next((s for s in shapes if s["highly_skewed"]), None)
    if skewed:
        found.append(("skew", skewed["column_name"], float(skewed["skew"])))
    if pairs:
        best = max(enumerate(pairs), key=lambda p: (abs(p[1][2]), -p[0]))[1]
        found.append(("correlation", f"{best[0]} & {best[1]}", float(best[2])))
    lopsided = next((b for b in balance if b["imbalanced"]), None)
    if lopsided:
        found.append(("imbalance", lopsided["column_name"], float(lopsided["mode_pct"])))
    most = None
    for s in shapes:
        if s["outlier_count"] and (most is None or s["outlier_count"] > most["outlier_count"]):
            most = s
    if most:
        found.append(("outliers", most["column_name"], float(most["outlier_count"])))
    return [(i + 1, f, s, d) for i, (f, s, d) in enumerate(found)]


def all_pairs(df: DataFrame, threshold: float = 0.35, stats: TableStats | None = None) -> list[tuple]:
    """Every pair with |r| >= threshold, in pair order."""
    if stats is None:
        stats = table_stats(df, categorical=[], fences=False, pairs=True)
    return [(a, b, r) for a, b, r in stats.pairs if r is not None and abs(r) >= threshold]


def ranked_insights(df: DataFrame) -> DataFrame:
    """Ranked findings of a table (see :func:`insight_rows`)."""
    stats = table_stats(df, categorical=string_columns(df), pairs=True)
    rows = insight_rows(quality_numbers(df, stats), shape_rows(df, stats), all_pairs(df, stats=stats),
                        balance_rows(df, stats))
    return df.sparkSession.createDataFrame(rows, INSIGHT_SCHEMA)


@dataclass
class OverviewPanels:
    """Data behind the four overview charts."""

    histogram: DataFrame | None
    top_values: DataFrame | None
    correlations: DataFrame | None
    boxes: DataFrame | None
    scatter: DataFrame | None = None
    notes: list[str] = field(default_factory=list)

    def as_long(self) -> DataFrame:
        """All panels as rows of (panel, label, measure, value)."""
        parts = []
        if self.histogram is not None:
            parts.append(self.histogram.select(
                F.lit("histogram").alias("panel"), F.col("bin").cast("string").alias("label"),
                F.lit("count").alias("measure"), F.col("count").cast("double").alias("value")))
        if self.top_values is not None:
            parts.append(self.top_values.select(
                F.lit("top_values").alias("panel"), F.col("value").alias("label"),
                F.lit("count").alias("measure"), F.col("count").cast("double").alias("value")))
        if self.correlations is not None:
            parts.append(self.correlations.select(
                F.lit("correlations").alias("panel"),
                F.concat_ws(" & ", "column_a", "column_b").alias("label"),
                F.lit("r").alias("measure"), F.col("r").alias("value")))
        if self.boxes is not None:
            stacked = self.boxes.select(
                F.col("x").cast("string").alias("label"),
                F.expr("stack(7, 'n', cast(n as double), 'q1', q1, 'median', median, 'q3', q3, "
                       "'whisker_low', whisker_low, 'whisker_high', whisker_high, "
                       "'outliers', cast(outliers as double)) as (measure, value)"))
            parts.append(stacked.select(F.lit("boxes").alias("panel"), "label", "measure", "value"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def overview_panels(df: DataFrame, stats: TableStats | None = None) -> OverviewPanels:
    """Histogram of the first numeric column, top 6 values of the first text column,
    correlations among the first six numeric columns, and box statistics of the first
    numeric column within the four commonest groups of the first text column.

    With ``stats`` (from :func:`table_stats` with ``top_k >= 6`` and pairs),
    only the histogram counts and the box statistics read the data again.
    """
    nums = numeric_columns(df)
    cats = string_columns(df)
    if stats is None:
        stats = table_stats(df, categorical=cats[:1], top_k=6, pairs=True)
    spark = df.sparkSession
    hist = None
    if nums:
        m, f = stats.moments[nums[0]], stats.fences.get(nums[0])
        summary = {"n": m["count"], "lo": m["min"], "hi": m["max"]}
        if f:
            summary.update(q1=f["q1"], q3=f["q3"])
        hist = charts.histogram_data(df, nums[0], summary=summary)
    top = None
    if cats:
        items = stats.top.get(cats[0], [])[:6]
        top = spark.createDataFrame([(i + 1, v, c) for i, (v, c) in enumerate(items)],
                                    "rank int, value string, count bigint")
    corr = None
    if len(nums) >= 2:
        first = nums[:6]
        keep = set(first)
        pairs = [(a, b, r) for a, b, r in stats.pairs if a in keep and b in keep]
        diag = {n: (1.0 if (stats.moments[n]["count"] or 0) >= 2 and stats.moments[n]["std"] > 0 else None)
                for n in first}
        corr = charts.correlation_matrix(df, first, pairs=pairs, diag=diag)
    boxes = scatter = None
    if nums and cats:
        groups = [v for v, _ in stats.top.get(cats[0], [])[:4]]
        inside = df.where(col(cats[0]).isin(*groups))
        boxes = charts.box_data(inside, cats[0], nums[0], largest=stats.moments[nums[0]]["count"])
    elif len(nums) >= 2:
        scatter = charts.scatter_data(df, nums[0], nums[1])
    return OverviewPanels(hist, top, corr, boxes, scatter)


@dataclass
class EdaReport:
    """Exploratory report: findings plus the tables they came from and a briefing."""

    quality: dict
    shape: DataFrame
    balance: DataFrame
    correlations: DataFrame
    insights: DataFrame
    panels: OverviewPanels
    briefing: str


def eda_report(df: DataFrame) -> EdaReport:
    """Full exploratory report on a table; the findings share one set of statistics."""
    spark = df.sparkSession
    stats = table_stats(df, categorical=string_columns(df), top_k=6, pairs=True)
    quality = quality_numbers(df, stats)
    shapes = shape_rows(df, stats)
    balance = balance_rows(df, stats)
    pairs = all_pairs(df, stats=stats)
    insights = insight_rows(quality, shapes, pairs, balance)
    shape_df = spark.createDataFrame(
        [(r["column_name"], r["mean"], r["std"], r["skew"], r["kurtosis"], r["outlier_count"],
          r["highly_skewed"]) for r in shapes],
        "column_name string, mean double, std double, skew double, kurtosis double, "
        "outlier_count bigint, highly_skewed boolean")
    balance_df = spark.createDataFrame(
        [(r["column_name"], r["distinct_count"], r["mode"], r["mode_pct"], r["high_cardinality"],
          r["imbalanced"]) for r in balance],
        "column_name string, distinct_count bigint, mode string, mode_pct double, "
        "high_cardinality boolean, imbalanced boolean")
    top = strongest_pairs(df, stats=stats)
    corr_df = spark.createDataFrame(
        [(i + 1, a, b, r, "Positive" if r > 0 else "Negative") for i, (a, b, r) in enumerate(top)],
        "rank int, column_a string, column_b string, r double, direction string")
    lines = [f"Data health score {quality['score']:.1f}/100: {quality['missing_pct']:.2f}% cells "
             f"missing, {quality['duplicates']:,} repeated rows."]
    for rank, finding, subject, detail in insights[1:]:
        lines.append(f"{rank}. {finding}: {subject} ({detail:,.3g}).")
    return EdaReport(quality, shape_df, balance_df, corr_df,
                     spark.createDataFrame(insights, INSIGHT_SCHEMA), overview_panels(df, stats),
                     "\n".join(lines))


__all__ = ["duplicate_rows", "quality_score", "distribution_shape", "category_balance",
           "top_correlations", "ranked_insights", "overview_panels", "eda_report"]
