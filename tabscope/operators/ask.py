"""Question-shaped operators: counts, aggregates, rates, modes and ranked groups.

These answer the everyday questions asked of an uploaded table ("how many",
"what is the average", "which group is largest"). Each is one declarative
plan: filters and projections reach the Parquet scan, grouped aggregates are
combined map-side before the shuffle, and ranked groups use salted top-k.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col
from tabscope.functions.quantiles import column_quantiles
from tabscope.functions.ranking import top_k_per_group

_AGGS = {"sum": F.sum, "mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}


def row_count(df: DataFrame) -> int:
    """Number of rows, repeated rows included."""
    return df.count()


def aggregate(df: DataFrame, measures: Mapping[str, tuple[str, Column | str]],
              where: Column | None = None, by: list[str] | None = None) -> DataFrame:
    """Aggregates named by ``measures`` ({output: (function, column or expression)}).

    Functions are sum, mean, min, max, count and median; nulls are skipped. With
    ``where`` the rows are filtered first; with ``by`` the result is grouped and
    rows with a null key are dropped.
    """
    data = df.where(where) if where is not None else df
    if by:
        for b in by:
            data = data.where(col(b).isNotNull())
    exprs = []
    for name, (fn, c) in measures.items():
        c = col(c) if isinstance(c, str) else c
        if fn == "median":
            exprs.append(F.median(c).alias(name))
        else:
            exprs.append(_AGGS[fn](c).alias(name))
    return data.groupBy(*[col(b) for b in by]).agg(*exprs) if by else data.agg(*exprs)


def measure_summary(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row per measure: total, mean, min, max and count of non-null values.

    All measures come from one aggregate over the table; the result is
    reshaped with ``stack``.
    """
    aggs = []
    for i, (_name, c) in enumerate(measures.items()):
        x = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        aggs += [F.sum(x).alias(f"t{i}"), F.avg(x).alias(f"m{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.count(x).alias(f"c{i}")]
    wide = df.agg(*aggs)
    pieces = ", ".join(f"'{n}', t{i}, m{i}, lo{i}, hi{i}, c{i}" for i, n in enumerate(measures))
    return wide.selectExpr(
        f"stack({len(measures)}, {pieces}) AS (measure, total, mean, min, max, count)")


def medians(df: DataFrame, names: list[str]) -> DataFrame:
    """Exact interpolated median and count of values for each column."""
    qs = column_quantiles(df, names, [0.5])
    counts = df.agg(*[F.count(as_double(n)).alias(f"c{i}") for i, n in enumerate(names)]).first()
    rows = [(n, None if qs[n] is None else qs[n][0], counts[f"c{i}"]) for i, n in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "column_name string, median double, count bigint")


def rate(df: DataFrame, condition: Column, by: str | None = None, label: str = "group") -> DataFrame:
    """Rows and percentage meeting ``condition`` (NULL counts as not met).

    With ``by``: one row per value of the column plus an overall row whose
    label is NULL (a rollup, one pass).
    """
    met = F.coalesce(condition, F.lit(False)).cast("int")
    aggs = [F.count(F.lit(1)).alias("rows"), (100.0 * F.avg(met)).alias("rate_pct")]
    if by is None:
        return df.agg(*aggs)
    return df.rollup(col(by).alias(label)).agg(*aggs)


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row per named predicate with the number of rows meeting it, in one pass."""
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(f"p{i}")
            for i, p in enumerate(predicates.values())]
    pieces = ", ".join(f"'{n}', p{i}" for i, n in enumerate(predicates))
    return df.agg(*aggs).selectExpr(f"stack({len(predicates)}, {pieces}) AS (predicate, rows)")


def distinct_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """Exact distinct non-null values of each column, in one aggregate."""
    aggs = [F.count_distinct(col(n)).alias(f"d{i}") for i, n in enumerate(names)]
    pieces = ", ".join(f"'{n}', d{i}" for i, n in enumerate(names))
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {pieces}) AS (column_name, distinct_values)")


def approx_distinct_counts(df: DataFrame, names: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates of each column (relative SD ``rsd``), low memory."""
    aggs = [F.approx_count_distinct(col(n), rsd).alias(f"d{i}") for i, n in enumerate(names)]
    pieces = ", ".join(f"'{n}', d{i}" for i, n in enumerate(names))
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {pieces}) AS (column_name, approx_distinct)")


def approx_quantiles(df: DataFrame, names: list[str], probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per column: rank error at most n / accuracy."""
    aggs = [F.percentile_approx(as_double(n), list(probs), accuracy).alias(f"q{i}")
            for i, n in enumerate(names)]
    row = df.agg(*aggs).first()
    rows = [(n, float(p), row[f"q{i}"][j] if row[f"q{i}"] else None)
            for i, n in enumerate(names) for j, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double")


def missing_count(df: DataFrame, names: list[str]) -> DataFrame:
    """Null cells of each column (empty strings are values)."""
    aggs = [F.count_if(col(n).isNull()).alias(f"m{i}") for i, n in enumerate(names)]
    pieces = ", ".join(f"'{n}', m{i}" for i, n in enumerate(names))
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {pieces}) AS (column_name, nulls)")


def group_totals(df: DataFrame, by: str, measure: Column, where: Column | None = None) -> DataFrame:
    """(group, total) with null keys dropped."""
    data = df.where(where) if where is not None else df
    return (data.where(col(by).isNotNull()).groupBy(col(by).alias("group_value"))
            .agg(F.sum(measure).alias("total")))


def top_group(df: DataFrame, by: str, measure: Column, where: Column | None = None) -> DataFrame:
    """Groups with the highest and the lowest total; ties go to the smaller group name."""
    totals = group_totals(df, by, measure, where).withColumn("__g", F.lit(0))
    hi = top_k_per_group(totals, ["__g"], [F.col("total").desc(), F.col("group_value").asc()], 1,
                         salt_on=F.xxhash64("group_value"))
    lo = top_k_per_group(totals, ["__g"], [F.col("total").asc(), F.col("group_value").asc()], 1,
                         salt_on=F.xxhash64("group_value"))
    return (hi.select(F.lit("highest").alias("which"), "group_value", "total")
            .unionByName(lo.select(F.lit("lowest").alias("which"), "group_value", "total")))


def nth_group(df: DataFrame, by: str, measure: Column, n: int) -> DataFrame:
    """The group in n-th place by total (descending, ties by name); empty if fewer groups."""
    totals = group_totals(df, by, measure).withColumn("__g", F.lit(0))
    ranked = top_k_per_group(totals, ["__g"], [F.col("total").desc(), F.col("group_value").asc()], n,
                             salt_on=F.xxhash64("group_value"))
    return ranked.where(F.col("rank") == n).select(F.col("group_value").alias(by), "total")


def most_frequent(df: DataFrame, name: str) -> DataFrame:
    """Modal non-null value (smallest on ties) and its count."""
    counts = df.where(col(name).isNotNull()).groupBy(col(name).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v"))).alias("b"))
    return best.select(F.col("b.v").cast("string").alias("mode"), (-F.col("b.neg")).alias("count"))


def top_groups(df: DataFrame, by: str, order_measure: str, measures: Mapping[str, Column],
               k: int) -> DataFrame:
    """The k groups with the largest ``order_measure``, ties by group ascending, with extras."""
    grouped = df.groupBy(col(by).alias(by)).agg(*[c.alias(n) for n, c in measures.items()])
    ranked = top_k_per_group(grouped.withColumn("__g", F.lit(0)), ["__g"],
                             [F.col(order_measure).desc(), col(by).asc()], k,
                             salt_on=F.xxhash64(col(by)))
    return ranked.select(F.col("rank").cast("int"), col(by), *list(measures))


def banded_rate(df: DataFrame, value: str, edges: list[tuple[str, float | None, float | None]],
                by: str, condition: Column, missing_label: str = "unknown",
                by_alias: str | None = None) -> DataFrame:
    """Rate of ``condition`` per numeric band of ``value`` and category ``by``.

    ``edges`` lists (label, lower inclusive, upper exclusive); a NULL value
    goes to ``missing_label``.
    """
    x = as_double(value)
    band = F.when(x.isNull(), F.lit(missing_label))
    for label, lo, hi in edges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= F.lit(lo))
        if hi is not None:
            cond = cond & (x < F.lit(hi))
        band = band.when(cond, F.lit(label))
    met = F.coalesce(condition, F.lit(False)).cast("int")
    return df.groupBy(band.alias("band"), col(by).alias(by_alias or by)).agg(
        F.count(F.lit(1)).alias("rows"), (100.0 * F.avg(met)).alias("rate_pct"))
