"""Column profiling: overview, totals, numeric summaries, outliers, commonest values,
correlated pairs, and the combined profile.

Every operator reads the table in a few shared passes:

* one wide aggregate for null counts and moments of all columns;
* one long-form ``(column, value)`` count table for distinct counts, modes and
  top values (partial aggregation collapses repeats before the shuffle);
* one exact-quantile pass for medians and quartiles;
* one aggregate for outlier counts against the broadcast fences.

Only schema-sized statistics reach the driver; results come back as small
DataFrames with explicit schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.columns import (agg_fields, as_double, col, is_numeric, numeric_columns,
                                        simple_type, stack_as_text, string_columns)
from tabscope.functions.moments import adjusted_kurtosis, adjusted_skew, pair_comoments, pearson_from
from tabscope.functions.quantiles import column_quantiles
from tabscope.functions.ranking import top_k_per_group


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column null counts in one pass."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(col(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)]
    row = df.agg(*aggs).first()
    return row["__rows"], {n: row[f"n{i}"] for i, n in enumerate(names)}


def value_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """Long-form (column_name, value, count) of non-null values shown as text."""
    return (stack_as_text(df, names)
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def distinct_counts(counts: DataFrame) -> dict[str, int]:
    """Distinct non-null values per column from a value-count table."""
    return {r[0]: r[1] for r in counts.groupBy("column_name").count().collect()}


def numeric_moments(df: DataFrame, names: list[str]) -> dict[str, dict]:
    """count, mean, std, min, max, adjusted skew and kurtosis per numeric column."""
    if not names:
        return {}
    aggs = []
    for i, n in enumerate(names):
        x = as_double(n)
        cnt = F.count(x)
        aggs += [cnt.alias(f"c{i}"), F.avg(x).alias(f"m{i}"),
                 F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 adjusted_skew(F.skewness(x), cnt).alias(f"k{i}"),
                 adjusted_kurtosis(F.kurtosis(x), cnt).alias(f"u{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, n in enumerate(names):
        c = row[f"c{i}"]
        std = row[f"s{i}"]
        if c == 1 or std != std:
            std = 0.0
        out[n] = {"count": c, "mean": row[f"m{i}"], "std": std, "min": row[f"lo{i}"],
                  "max": row[f"hi{i}"], "skew": row[f"k{i}"], "kurtosis": row[f"u{i}"]}
    return out


def iqr_fences(df: DataFrame, names: list[str], k: float = 1.5) -> dict[str, dict]:
    """Quartiles, median, fences and outlier counts of numeric columns."""
    qs = column_quantiles(df, names, [0.25, 0.5, 0.75])
    fences = {}
    for n in names:
        if qs.get(n) is None:
            continue
        q1, med, q3 = qs[n]
        iqr = q3 - q1
        fences[n] = {"q1": q1, "median": med, "q3": q3, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
    if fences:
        aggs = []
        for i, n in enumerate(fences):
            x = as_double(n)
            f = fences[n]
            aggs += [F.count_if((x < F.lit(f["lower"])) | (x > F.lit(f["upper"]))).alias(f"o{i}"),
                     F.count(x).alias(f"c{i}")]
        row = df.agg(*aggs).first()
        for i, n in enumerate(fences):
            fences[n]["outliers"] = row[f"o{i}"]
            fences[n]["count"] = row[f"c{i}"]
    return fences


def correlation_pairs(df: DataFrame, names: list[str],
                      moments: dict[str, dict] | None = None) -> list[tuple[str, str, float | None]]:
    """Pearson r over complete pairs for each pair (a before b), None where undefined.

    A pair with a constant column is undefined. ``moments`` (means, minima and
    maxima per column), when known, saves the first pass.
    """
    if len(names) < 2:
        return []
    if moments is None:
        row = df.agg(*[e for i, n in enumerate(names) for e in
                       (F.avg(as_double(n)).alias(f"m{i}"), F.min(as_double(n)).alias(f"lo{i}"),
                        F.max(as_double(n)).alias(f"hi{i}"))]).first()
        moments = {n: {"mean": row[f"m{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
                   for i, n in enumerate(names)}
    co = pair_comoments(df, names, {n: moments[n]["mean"] for n in names})

    def varies(n):
        return moments[n]["min"] is not None and moments[n]["min"] != moments[n]["max"]

    return [(a, b, pearson_from(*co[(a, b)]) if varies(a) and varies(b) else None)
            for i, a in enumerate(names) for b in names[i + 1:]]


@dataclass
class TableStats:
    """Schema-sized statistics of a table, gathered in as few passes as possible."""

    rows: int
    nulls: dict[str, int]
    numeric: list[str]
    moments: dict[str, dict]
    fences: dict[str, dict]
    pairs: list[tuple[str, str, float | None]]
    distinct: dict[str, int]
    categories: dict[str, dict]
    top: dict[str, list[tuple[str, int]]]


def table_stats(df: DataFrame, *, numeric_distinct: bool = False, categorical: list[str] | None = None,
                top_k: int = 0, pairs: bool = False, fences: bool = True, k: float = 1.5) -> TableStats:
    """Null counts, moments, correlations, quartiles, outliers and category counts.

    Passes: one aggregate for row and null counts, moments and co-moments of
    every numeric pair; one for numeric distinct counts (optional); one exact
    quantile aggregate; one for outlier counts; and, for text columns, one
    long-form value-count table (persisted) read twice, for per-column
    distinct counts and modes and for the salted top-k.
    """
    names = df.columns
    nums = numeric_columns(df)
    cats = [c for c in names if c not in nums] if categorical is None else categorical
    aggs = [(F.count(F.lit(1)).alias("__rows"), 1)]
    aggs += [(F.count_if(col(n).isNull()).alias(f"n{i}"), 1) for i, n in enumerate(names)]
    for i, n in enumerate(nums):
        x = as_double(n)
        cnt = F.count(x)
        aggs += [(cnt.alias(f"c{i}"), 1), (F.avg(x).alias(f"m{i}"), 2),
                 (F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s{i}"), 3),
                 (F.min(x).alias(f"lo{i}"), 1), (F.max(x).alias(f"hi{i}"), 1),
                 (adjusted_skew(F.skewness(x), F.count(x)).alias(f"k{i}"), 6),
                 (adjusted_kurtosis(F.kurtosis(x), F.count(x)).alias(f"u{i}"), 6)]
    row = agg_fields(aggs, df)
    rows = row["__rows"]
    nulls = {n: row[f"n{i}"] for i, n in enumerate(names)}
    moments = {}
    for i, n in enumerate(nums):
        c = row[f"c{i}"]
        std = row[f"s{i}"]
        if c == 1 or std != std:
            std = 0.0
        moments[n] = {"count": c, "mean": row[f"m{i}"], "std": std, "min": row[f"lo{i}"],
                      "max": row[f"hi{i}"], "skew": row[f"k{i}"], "kurtosis": row[f"u{i}"]}
    pair_r = correlation_pairs(df, nums, moments) if pairs else []
    distinct: dict[str, int] = {}
    if numeric_distinct and nums:
        # as doubles, whole numbers above 2^53 would merge
        exact = [as_double(n) if isinstance(df.schema[n].dataType, (T.FloatType, T.DoubleType)) else col(n) for n in nums]
        d = df.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(exact)]).first()
        distinct.update({n: d[f"d{i}"] for i, n in enumerate(nums)})
    fence = {}
    if fences and nums:
        qs = column_quantiles(df, nums, [0.25, 0.5, 0.75], counts={n: moments[n]["count"] for n in nums})
        for n in nums:
            if qs.get(n) is None:
                continue
            q1, med, q3 = qs[n]
            iqr = q3 - q1
            fence[n] = {"q1": q1, "median": med, "q3": q3, "lower": q1 - k * iqr, "upper": q3 + k * iqr,
                        "count": moments[n]["count"]}
        if fence:
            o = df.agg(*[F.count_if((as_double(n) < F.lit(f["lower"])) | (as_double(n) > F.lit(f["upper"])))
                         .alias(f"o{i}") for i, (n, f) in enumerate(fence.items())]).first()
            for i, n in enumerate(fence):
                fence[n]["outliers"] = o[f"o{i}"]
    categories: dict[str, dict] = {}
    top: dict[str, list[tuple[str, int]]] = {}
    if cats:
        counts = value_counts(df, cats).persist()
        per = counts.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct"), F.sum("count").alias("nonnull"),
            F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v"))).alias("best"))
        for r in per.collect():
            distinct[r["column_name"]] = r["distinct"]
            categories[r["column_name"]] = {"distinct": r["distinct"], "nonnull": r["nonnull"],
                                            "mode": r["best"]["v"], "mode_count": -r["best"]["neg"]}
        if top_k:
            for r in ranked_values(counts, top_k).select("column_name", "rank", "value", "count").collect():
                top.setdefault(r["column_name"], []).append((r["rank"], r["value"], r["count"]))
            top = {c: [(v, n) for _, v, n in sorted(items)] for c, items in top.items()}
        counts.unpersist()
    return TableStats(rows, nulls, nums, moments, fence, pair_r, distinct, categories, top)


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: Spark type, null count, null percentage and exact distinct count.

    Numbers are counted as numbers (0.0 and -0.0 are one value), other
    columns by their text.
    """
    st = table_stats(df, numeric_distinct=True, fences=False)
    rows, nulls, distinct = st.rows, st.nulls, st.distinct
    data = [(n, simple_type(df.schema[n].dataType), nulls[n],
             (100.0 * nulls[n] / rows) if rows else 0.0, distinct.get(n, 0)) for n in df.columns]
    schema = "column_name string, data_type string, null_count bigint, null_pct double, distinct_count bigint"
    return _spark(df).createDataFrame(data, schema)


def table_totals(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and missing percentage of all cells."""
    rows, nulls = null_counts(df)
    cols = len(df.columns)
    missing = sum(nulls.values())
    pct = 100.0 * missing / (rows * cols) if rows and cols else 0.0
    return _spark(df).createDataFrame([(rows, cols, missing, pct)],
                                      "rows bigint, columns int, missing_cells bigint, missing_pct double")


def numeric_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample SD, median, min, max and adjusted skew of each numeric column."""
    names = numeric_columns(df)
    mom = numeric_moments(df, names)
    meds = column_quantiles(df, names, [0.5])
    data = [(n, m["count"], m["mean"], m["std"], meds[n][0], m["min"], m["max"], m["skew"])
            for n, m in mom.items() if m["count"]]
    schema = ("column_name string, count bigint, mean double, std double, median double, "
              "min double, max double, skew double")
    return _spark(df).createDataFrame(data, schema)


def iqr_outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Per numeric column: quartiles, fences and the values strictly outside them."""
    fences = iqr_fences(df, numeric_columns(df), k)
    data = [(n, f["q1"], f["q3"], f["lower"], f["upper"], f["outliers"],
             100.0 * f["outliers"] / f["count"]) for n, f in fences.items()]
    schema = ("column_name string, q1 double, q3 double, lower double, upper double, "
              "outlier_count bigint, outlier_pct double")
    return _spark(df).createDataFrame(data, schema)


def ranked_values(counts: DataFrame, k: int) -> DataFrame:
    """The k commonest values per column, count descending then value ascending."""
    return top_k_per_group(counts, ["column_name"],
                           [F.col("count").desc(), F.col("value").asc()], k,
                           salt_on=F.xxhash64("value"))


def top_categories(df: DataFrame, k: int = 5) -> DataFrame:
    """Distinct count and the k commonest values of each string column."""
    names = string_columns(df)
    counts = value_counts(df, names).persist()
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    top = ranked_values(counts, k)
    out = (top.join(distinct, "column_name")
           .select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                   F.col("count").cast("bigint"), F.col("distinct_count").cast("bigint")))
    return out


def high_correlations(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Numeric column pairs whose Pearson r reaches the threshold in absolute value."""
    pairs = correlation_pairs(df, numeric_columns(df))
    data = [(a, b, r) for a, b, r in pairs if r is not None and abs(r) >= threshold]
    return _spark(df).createDataFrame(data, "column_a string, column_b string, r double")


@dataclass
class Profile:
    """Result of :func:`profile`: per-column table, totals, correlated pairs, summary text."""

    columns: DataFrame
    totals: DataFrame
    correlations: DataFrame
    summary: str


def profile(df: DataFrame, top_k: int = 5, corr_threshold: float = 0.5) -> Profile:
    """Full column profile with table totals, correlated pairs and a short summary."""
    spark = _spark(df)
    names = df.columns
    st = table_stats(df, numeric_distinct=True, top_k=top_k, pairs=True)
    rows, nulls, nums = st.rows, st.nulls, st.numeric
    cats = [n for n in names if n not in nums]
    data = []
    for i, n in enumerate(names):
        pct = 100.0 * nulls[n] / rows if rows else 0.0
        if n in nums:
            m, f = st.moments[n], st.fences.get(n)
            if m["count"]:
                data.append((i + 1, n, "numeric", nulls[n], pct, st.distinct.get(n, 0), m["mean"],
                             m["std"], f["median"], m["min"], m["max"], m["skew"], f["outliers"], None))
            else:
                data.append((i + 1, n, "numeric", nulls[n], pct, st.distinct.get(n, 0),
                             None, None, None, None, None, None, None, None))
        else:
            data.append((i + 1, n, "categorical", nulls[n], pct, st.distinct.get(n, 0),
                         None, None, None, None, None, None, None, [v for v, _ in st.top.get(n, [])]))
    schema = ("position int, column_name string, kind string, null_count bigint, null_pct double, "
              "distinct_count bigint, mean double, std double, median double, min double, "
              "max double, skew double, outlier_count bigint, top_values array<string>")
    columns = spark.createDataFrame(data, schema)
    missing = sum(nulls.values())
    mpct = 100.0 * missing / (rows * len(names)) if rows and names else 0.0
    totals = spark.createDataFrame([(rows, len(names), missing, mpct)],
                                   "rows bigint, columns int, missing_cells bigint, missing_pct double")
    pairs = [(a, b, r) for a, b, r in st.pairs if r is not None and abs(r) >= corr_threshold]
    corr = spark.createDataFrame(pairs, "column_a string, column_b string, r double")
    lines = [f"Dataset: {rows:,} rows x {len(names)} columns; {missing:,} missing cells ({mpct:.2f}%).",
             f"Numeric columns ({len(nums)}): {', '.join(nums) or 'none'}.",
             f"Categorical columns ({len(cats)}): {', '.join(cats) or 'none'}."]
    for n in nums:
        f = st.fences.get(n)
        if f and f["outliers"]:
            lines.append(f"{n}: {f['outliers']:,} outliers beyond 1.5 IQR.")
    for a, b, r in pairs:
        lines.append(f"{a} and {b} correlate (r = {r:.2f}).")
    return Profile(columns, totals, corr, "\n".join(lines))


def is_numeric_column(df: DataFrame, name: str) -> bool:
    """True when the column is integer, floating or decimal."""
    return is_numeric(df.schema[name].dataType)


__all__ = ["column_overview", "table_totals", "numeric_summary", "iqr_outliers",
           "top_categories", "high_correlations", "profile", "Profile"]
