"""Hypothesis tests with effect sizes.

Spark aggregates the sufficient statistics (group moments, contingency counts,
value-count mid-ranks, co-moments); the few resulting numbers are turned into
statistics and p-values on the driver with :mod:`tabscope.functions.distributions`.
Group labels are sorted so results do not depend on row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import distributions as dist
from tabscope.functions.columns import as_double, col
from tabscope.functions.ranking import top_k_per_group, value_mid_ranks
from tabscope.session import ship_package


def _as_col(c: str | Column) -> Column:
    return col(c) if isinstance(c, str) else c


def _require_two(found: list, group: str) -> None:
    """Fail unless two groups were found; callers fetch three at most."""
    if len(found) != 2:
        raise ValueError(f"expected exactly two groups in {group!r}, found {len(found) if len(found) < 3 else 'more'}")


def _two_groups(df: DataFrame, value: str, group: str) -> list:
    stats = (df.where(col(group).isNotNull()).select(col(group).alias("g"), as_double(value).alias("x"))
             .where(F.col("x").isNotNull())
             .groupBy("g").agg(F.count("x").alias("n"), F.avg("x").alias("m"),
                               F.var_samp("x").alias("v")).limit(3).collect())
    _require_two(stats, group)
    return sorted(stats, key=lambda r: r["g"])


def welch_t_test(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Welch two-sample t-test with Welch-Satterthwaite df and Cohen's d (pooled SD)."""
    a, b = _two_groups(df, value, group)
    n1, n2, m1, m2 = a["n"], b["n"], a["m"], b["m"]
    v1 = a["v"] if a["v"] == a["v"] and a["v"] is not None else 0.0
    v2 = b["v"] if b["v"] == b["v"] and b["v"] is not None else 0.0
    se2 = v1 / n1 + v2 / n2
    t = (m1 - m2) / math.sqrt(se2) if se2 > 0 else float("nan")
    dfree = se2 ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1)) \
        if se2 > 0 and n1 > 1 and n2 > 1 else float("nan")
    p = dist.t_two_sided(t, dfree)
    pooled = math.sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)) if n1 + n2 > 2 else 0.0
    d = (m1 - m2) / pooled if pooled > 0 else 0.0
    row = (str(a["g"]), str(b["g"]), n1, n2, m1, m2, t, dfree, p, d, bool(p < alpha))
    return df.sparkSession.createDataFrame([row], (
        "group_1 string, group_2 string, n_1 bigint, n_2 bigint, mean_1 double, mean_2 double, "
        "t_statistic double, df double, p_value double, cohens_d double, significant boolean"))


def normality_check(df: DataFrame, value: str, group: str, order_by: str, limit: int = 500,
                    alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk W and p-value per group on the first ``limit`` values in ``order_by`` order.

    The first values are picked with a salted top-k, so no task holds more
    than ``limit`` values per salt bucket; each group's sample (at most
    ``limit`` values) is then tested inside one ``applyInPandas`` call.
    """
    ship_package(df.sparkSession)
    gtype = df.schema[group].dataType
    kept = (df.where(col(group).isNotNull())
            .select(col(group).alias("group"), col(order_by).alias("__o"), as_double(value).alias("x"))
            .where(F.col("x").isNotNull()))
    first = top_k_per_group(kept, ["group"], [F.col("__o").asc(), F.col("x").asc()], limit,
                            salt_on=F.xxhash64("__o"))
    out_schema = T.StructType([T.StructField("group", gtype), T.StructField("n", T.LongType()),
                               T.StructField("w", T.DoubleType()), T.StructField("p_value", T.DoubleType())])

    def test(pdf):
        import pandas as pd
        w, p = dist.shapiro_wilk(pdf["x"].tolist())
        return pd.DataFrame({"group": [pdf["group"].iloc[0]], "n": [len(pdf)], "w": [w], "p_value": [p]})

    res = first.select("group", "x").groupBy("group").applyInPandas(test, out_schema)
    return res.withColumn("normal", F.col("p_value") >= F.lit(alpha))


def crosstab(df: DataFrame, a: str | Column, b: str | Column) -> DataFrame:
    """Contingency counts of every (a level, b level) pair, empty cells as 0."""
    pairs = df.select(_as_col(a).cast("string").alias("a_value"), _as_col(b).cast("string").alias("b_value"))
    pairs = pairs.where(F.col("a_value").isNotNull() & F.col("b_value").isNotNull())
    counts = pairs.groupBy("a_value", "b_value").agg(F.count(F.lit(1)).alias("count")).persist()
    b_levels = sorted(r[0] for r in counts.select("b_value").distinct().collect())
    grid = (counts.select("a_value").distinct()
            .withColumn("b_value", F.explode(F.array(*[F.lit(v) for v in b_levels]))))
    return (grid.join(counts, ["a_value", "b_value"], "left").fillna(0, ["count"])
            .select("a_value", "b_value", F.col("count").cast("bigint")))


def chi_square_test(df: DataFrame, a: str | Column, b: str | Column, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence; Yates' correction on 2x2 tables; Cramer's V.

    Uses ``sum(O^2 / E) - n`` over observed cells, which is exact without
    materialising empty cells; only the 2x2 correction reads all four cells.
    """
    pairs = df.select(_as_col(a).cast("string").alias("a"), _as_col(b).cast("string").alias("b"))
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    cells = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("o")).persist()
    rows_t = cells.groupBy("a").agg(F.sum("o").alias("ra"))
    cols_t = cells.groupBy("b").agg(F.sum("o").alias("cb"))
    shape = cells.agg(F.sum("o").alias("n"), F.count_distinct("a").alias("r"),
                      F.count_distinct("b").alias("c")).first()
    n, r, c = shape["n"] or 0, shape["r"] or 0, shape["c"] or 0
    dof = max(0, (r - 1) * (c - 1))
    if n == 0 or dof == 0:
        chi2, p = 0.0, 1.0
    elif dof == 1:
        ra = {x["a"]: x["ra"] for x in rows_t.collect()}
        cb = {x["b"]: x["cb"] for x in cols_t.collect()}
        obs = {(x["a"], x["b"]): x["o"] for x in cells.collect()}
        chi2 = 0.0
        for ka, va in ra.items():
            for kb, vb in cb.items():
                e = va * vb / n
                dev = abs(obs.get((ka, kb), 0) - e)
                chi2 += (dev - min(0.5, dev)) ** 2 / e
        p = dist.chi2_sf(chi2, dof)
    else:
        joined = (cells.join(rows_t, "a").join(cols_t, "b"))
        s = joined.agg(F.sum(F.col("o").cast("double") * F.col("o") * F.lit(n)
                             / (F.col("ra").cast("double") * F.col("cb")))).first()[0]
        chi2 = max(0.0, s - n)
        p = dist.chi2_sf(chi2, dof)
    cells.unpersist()
    k = min(r, c)
    v = math.sqrt(chi2 / n / (k - 1)) if n and k > 1 else 0.0
    return df.sparkSession.createDataFrame(
        [(n, chi2, dof, p, v, bool(p < alpha))],
        "n bigint, chi2 double, dof int, p_value double, cramers_v double, significant boolean")


def anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA F test with eta squared, from per-group moments."""
    g = (df.where(col(group).isNotNull()).select(col(group).cast("string").alias("g"),
                                                  as_double(value).alias("x"))
         .where(F.col("x").isNotNull())
         .groupBy("g").agg(F.count("x").alias("n"), F.avg("x").alias("m"),
                           F.coalesce(F.var_pop("x"), F.lit(0.0)).alias("vp")).collect())
    g = [r for r in g if r["n"] > 0]
    k = len(g)
    n = sum(r["n"] for r in g)
    grand = sum(r["n"] * r["m"] for r in g) / n if n else float("nan")
    ss_b = sum(r["n"] * (r["m"] - grand) ** 2 for r in g)
    ss_w = sum(r["n"] * r["vp"] for r in g)
    df_b, df_w = k - 1, n - k
    f = (ss_b / df_b) / (ss_w / df_w) if df_b > 0 and df_w > 0 and ss_w > 0 else float("nan")
    p = dist.f_sf(f, df_b, df_w) if f == f else float("nan")
    total = ss_b + ss_w
    eta = ss_b / total if total > 0 else 0.0
    sizes = {r["g"]: r["n"] for r in sorted(g, key=lambda r: r["g"])}
    return df.sparkSession.createDataFrame(
        [(k, n, f, df_b, df_w, p, eta, sizes)],
        "k int, n bigint, f_statistic double, df_between int, df_within bigint, p_value double, "
        "eta_squared double, group_sizes map<string,bigint>")


def mann_whitney(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U with tie and continuity corrections, exact for small untied samples.

    Ranks come from distinct-value counts (range-partitioned running sums), so
    the data is never sorted in one task.
    """
    kept = (df.where(col(group).isNotNull()).select(col(group).cast("string").alias("g"),
                                                     as_double(value).alias("x"))
            .where(F.col("x").isNotNull()))
    labels = sorted(r[0] for r in kept.select("g").distinct().limit(3).collect())
    _require_two(labels, group)
    g1 = labels[0]
    counts = kept.groupBy("x").agg(F.count(F.lit(1)).alias("count"),
                                   F.count_if(F.col("g") == F.lit(g1)).alias("c1"))
    ranked = value_mid_ranks(counts, "x")
    s = ranked.agg(F.sum(F.col("c1") * F.col("mid_rank")).alias("r1"), F.sum("c1").alias("n1"),
                   F.sum("count").alias("n"),
                   F.sum(F.pow(F.col("count").cast("double"), 3) - F.col("count")).alias("ties"),
                   F.max("count").alias("maxc")).first()
    n1, n = s["n1"], s["n"]
    n2 = n - n1
    u1 = s["r1"] - n1 * (n1 + 1) / 2.0
    if min(n1, n2) <= 8 and s["maxc"] == 1:
        p = dist.mann_whitney_exact_sf(u1, n1, n2)
    else:
        mu = n1 * n2 / 2.0
        var = n1 * n2 / 12.0 * ((n + 1) - s["ties"] / (n * (n - 1)))
        if var <= 0:
            p = 1.0
        else:
            z = (abs(u1 - mu) - 0.5) / math.sqrt(var)
            p = min(1.0, 2.0 * dist.norm_sf(z))
    rb = 1.0 - 2.0 * u1 / (n1 * n2)
    return df.sparkSession.createDataFrame(
        [(g1, labels[1], n1, n2, u1, p, rb, bool(p < alpha))],
        "group_1 string, group_2 string, n_1 bigint, n_2 bigint, u_statistic double, p_value double, "
        "rank_biserial double, significant boolean")


def _pearson_row(df: DataFrame, x: Column, y: Column):
    s = df.agg(F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("sxy"),
               F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy")).first()
    n = s["n"] or 0
    if n < 3 or not s["sxx"] or not s["syy"] or s["sxx"] <= 0 or s["syy"] <= 0:
        return n, None, None
    r = max(-1.0, min(1.0, s["sxy"] / math.sqrt(s["sxx"] * s["syy"])))
    if abs(r) >= 1.0:
        return n, r, 0.0
    t = r * math.sqrt((n - 2) / (1 - r * r))
    return n, r, dist.t_two_sided(t, n - 2)


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Pearson r on complete pairs with its two-sided t-test p-value."""
    n, r, p = _pearson_row(df, as_double(x), as_double(y))
    return df.sparkSession.createDataFrame(
        [(n, r, p, None if p is None else bool(p < alpha))],
        "n bigint, r double, p_value double, significant boolean")


def _attach_ranks(pairs: DataFrame, name: str) -> DataFrame:
    counts = pairs.groupBy(name).agg(F.count(F.lit(1)).alias("count"))
    ranked = value_mid_ranks(counts, name).select(name, F.col("mid_rank").alias(f"{name}_rank"))
    return pairs.join(ranked, name)


def spearman_test(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Spearman rho: Pearson r of mid-ranks over complete pairs, with its t-test p-value."""
    pairs = df.select(as_double(x).alias("x"), as_double(y).alias("y"))
    pairs = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranked = _attach_ranks(_attach_ranks(pairs, "x"), "y")
    n, rho, p = _pearson_row(ranked, F.col("x_rank"), F.col("y_rank"))
    return df.sparkSession.createDataFrame(
        [(n, rho, p, None if p is None else bool(p < alpha))],
        "n bigint, rho double, p_value double, significant boolean")
