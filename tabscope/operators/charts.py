"""The tables behind charts: Spark computes what a chart would draw.

Bars and lines carry a mean with a normal 95% interval (mean +- 1.96 standard
errors); histograms share equal-width bins across hues; density curves are a
Gaussian kernel estimate on a fixed grid; box charts carry exact quartiles and
whiskers. Nothing is sampled or capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, numeric_columns
from tabscope.functions.quantiles import column_quantiles, quantile_table
from tabscope.functions.ranking import top_k_per_group
from tabscope.operators.profile import correlation_pairs
from tabscope.session import ship_package

_KERNEL_ROWS = 4096


def _interval(n, mean, sd):
    half = F.lit(1.96) * sd / F.sqrt(n.cast("double"))
    ok = n >= 2
    return F.when(ok, mean - half), F.when(ok, mean + half)


def bar_data(df: DataFrame, x: str, y: str | None = None, hue: str | None = None,
             agg: str | None = None) -> DataFrame:
    """Bar heights per x (and hue). Without ``agg``: n, mean and a 95% interval.

    With ``agg`` in mean, sum, count or median: n and ``value``. Without ``y``
    the bars count rows (see :func:`count_data`).
    """
    if y is None:
        return count_data(df, x, hue)
    keys = [x] + ([hue] if hue else [])
    kept = df.where(F.col(f"`{x}`").isNotNull())
    if hue:
        kept = kept.where(col(hue).isNotNull())
    yv = as_double(y)
    names = ["x"] + (["hue"] if hue else [])
    grouped = kept.groupBy(*[col(k).alias(a) for k, a in zip(keys, names)])
    if agg is None:
        out = grouped.agg(F.count(yv).alias("n"), F.avg(yv).alias("mean"),
                          F.stddev_samp(yv).alias("__sd"))
        lo, hi = _interval(F.col("n"), F.col("mean"), F.col("__sd"))
        return out.select(*names, "n", "mean", lo.alias("ci_low"), hi.alias("ci_high"))
    if agg == "median":
        med = quantile_table(kept.select(*[col(k).alias(a) for k, a in zip(keys, names)],
                                         yv.alias("__y")), names, "__y", [0.5])
        return med.select(*names, "n", F.col("quantiles")[0].alias("value"))
    fn = {"mean": F.avg, "sum": F.sum, "count": F.count}[agg]
    return grouped.agg(F.count(yv).alias("n"), fn(yv).cast("double").alias("value"))


def count_data(df: DataFrame, x: str, hue: str | None = None) -> DataFrame:
    """Rows per x (and hue); rows with a null key dropped."""
    kept = df.where(col(x).isNotNull())
    keys = [col(x).alias("x")]
    if hue:
        kept = kept.where(col(hue).isNotNull())
        keys.append(col(hue).alias("hue"))
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def _by_hue(df: DataFrame, hue: str | None) -> tuple[DataFrame, list[Column]]:
    """Rows that have a hue, if one is asked for, and the column to group by."""
    return (df.where(col(hue).isNotNull()), [col(hue).alias("hue")]) if hue else (df, [])


def line_data(df: DataFrame, x: str, y: str, hue: str | None = None) -> DataFrame:
    """Mean y per distinct non-null x (and hue) with a 95% interval, ordered by x."""
    yv = as_double(y)
    kept, by = _by_hue(df.where(col(x).isNotNull()), hue)
    out = (kept.groupBy(col(x).alias("x"), *by)
           .agg(F.count(yv).alias("n"), F.avg(yv).alias("mean"), F.stddev_samp(yv).alias("__sd")))
    lo, hi = _interval(F.col("n"), F.col("mean"), F.col("__sd"))
    names = ["x", "hue"] if hue else ["x"]
    return out.select(*names, "n", "mean", lo.alias("ci_low"), hi.alias("ci_high")).orderBy(*names)


def scatter_data(df: DataFrame, x: str, y: str, hue: str | None = None,
                 key: str | None = None) -> DataFrame:
    """Every complete (x, y[, hue]) point, with its key column when given."""
    cond = col(x).isNotNull() & col(y).isNotNull()
    if hue:
        cond = cond & col(hue).isNotNull()
    sel = ([col(key)] if key else []) + [as_double(x).alias("x"), as_double(y).alias("y")]
    if hue:
        sel.append(col(hue).alias("hue"))
    return df.where(cond).select(*sel).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def auto_bins(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """NumPy's 'auto' bin count: the narrower of Sturges and Freedman-Diaconis widths,
    the latter floored at half the square-root rule."""
    rng = hi - lo
    if n <= 0 or rng == 0:
        return 1
    sturges = rng / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    sqrt_rule = rng / math.sqrt(n) / 2.0
    h = min(sturges, max(fd, sqrt_rule))
    return 1 if h == 0 else int(math.ceil(rng / h))


def histogram_data(df: DataFrame, x: str, hue: str | None = None,
                   bins: int | None = None, summary: dict | None = None) -> DataFrame:
    """Equal-width histogram, bins shared by all hues, last bin closed, empty bins kept.

    ``summary`` may carry the count, min, max, q1 and q3 of the kept values
    when the caller already has them (saves two passes).
    """
    kept = df.where(col(x).isNotNull())
    if hue:
        kept = kept.where(col(hue).isNotNull())
    xv = as_double(x)
    kept = kept.select(xv.alias("__x"), (col(hue) if hue else F.lit(None).cast("string")).alias("hue"))
    kept = kept.where(F.col("__x").isNotNull())
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, hue string, count bigint"
    if summary is None:
        st = kept.agg(F.count(F.lit(1)).alias("n"), F.min("__x").alias("lo"),
                      F.max("__x").alias("hi")).first()
        summary = {"n": st["n"], "lo": st["lo"], "hi": st["hi"]}
    if not summary["n"]:
        return spark.createDataFrame([], schema)
    n, lo, hi = summary["n"], summary["lo"], summary["hi"]
    if bins is None:
        if "q1" in summary:
            q1, q3 = summary["q1"], summary["q3"]
        else:
            q1, q3 = column_quantiles(kept, ["__x"], [0.25, 0.75], counts={"__x": n})["__x"]
        bins = auto_bins(n, lo, hi, q1, q3)
    rng = hi - lo
    width = rng / bins
    if rng == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("__x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = kept.groupBy(b.alias("bin"), "hue").agg(F.count(F.lit(1)).alias("count"))
    hues = [r[0] for r in kept.select("hue").distinct().collect()] if hue else [None]
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .withColumn("hue", F.explode(F.array(*[F.lit(h).cast("string") for h in hues]))))
    edges = (grid.withColumn("lower", F.lit(lo) + (F.col("bin") - 1) * F.lit(rng) / F.lit(bins))
             .withColumn("upper", F.lit(lo) + F.col("bin") * F.lit(rng) / F.lit(bins)))
    cond = (edges["bin"] == counts["bin"]) & edges["hue"].eqNullSafe(counts["hue"])
    out = edges.join(counts, cond, "left")
    return out.select(edges["bin"], "lower", "upper", edges["hue"],
                      F.coalesce(counts["count"], F.lit(0)).cast("bigint").alias("count"))


def _kernel_sums(lo: float, hi: float, points: int):
    """For each hue of a batch, the sum of its values' kernels at every grid point."""
    grid = np.linspace(lo, hi, points)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), _KERNEL_ROWS):
                part = batch.slice(i, _KERNEL_ROWS)
                coded = part["hue"].dictionary_encode(null_encoding="encode")
                code = np.asarray(coded.indices)
                order = np.argsort(code, kind="stable")
                value, width, times = (np.asarray(part[c], float)[order, None] for c in ("value", "width", "times"))
                first = np.flatnonzero(np.append(True, np.diff(code[order]) > 0))
                sums = np.add.reduceat(times * np.exp(-((grid - value) / width) ** 2 / 2), first, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.take(pa.array(np.repeat(code[order][first], points))),
                     pa.array(np.tile(np.arange(1, points + 1, dtype=np.int32), len(first))), pa.array(sums.ravel())],
                    names=["hue", "point", "total"])

    return run


def density_data(df: DataFrame, x: str, points: int = 200, hue: str | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points from min to max.

    Bandwidth is ``sd * n^(-1/5)``. With ``hue``, each hue has its own bandwidth and
    density over the grid of the whole table; the density is null where the bandwidth is
    0 or undefined. Equal values are counted first, then one pass adds up all kernels.
    """
    ship_package(df.sparkSession)
    value = as_double(x)
    edge = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    kept, _ = _by_hue(df, hue)
    kept = kept.select((col(hue).cast("string") if hue else F.lit("")).alias("hue"), value.alias("value")).where("value is not null")
    spread = kept.groupBy("hue").agg(F.count("*").alias("n"), F.stddev_samp("value").alias("sd"))
    spread = spread.select("hue", "n", (F.col("sd") * F.pow("n", F.lit(-0.2))).alias("width"))
    times = kept.groupBy("hue", "value").agg(F.count("*").alias("times"))
    sums = (times.join(spread.where("width > 0"), "hue").select("hue", "value", "width", "times")
            .mapInArrow(_kernel_sums(edge["lo"] or 0.0, edge["hi"] or 0.0, points), "hue string, point int, total double")
            .groupBy("hue", "point").agg(F.sum("total").alias("total")))
    step = ((edge["hi"] or 0.0) - (edge["lo"] or 0.0)) / max(1, points - 1)
    grid = spread.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    density = F.col("total") / (F.col("n") * F.col("width") * math.sqrt(2 * math.pi))
    out = (grid.join(sums, ["hue", "point"], "left")
           .select("hue", "point", (F.lit(edge["lo"]) + (F.col("point") - 1) * F.lit(step)).alias("x"), density.alias("density")))
    return out if hue else out.drop("hue").where("density is not null")


def box_data(df: DataFrame, x: str, y: str, largest: int | None = None, hue: str | None = None) -> DataFrame:
    """Per group (and hue): n, exact quartiles, whiskers at the furthest values within 1.5 IQR,
    and the number of values beyond them.

    ``largest``, an upper bound on the values of one group, keeps the result lazy
    when the caller knows it.
    """
    kept, by = _by_hue(df.where(col(x).isNotNull()), hue)
    keys = ["x", "hue"] if hue else ["x"]
    kept = kept.select(col(x).alias("x"), *by, as_double(y).alias("__y")).where(F.col("__y").isNotNull())
    qt = quantile_table(kept, keys, "__y", [0.25, 0.5, 0.75], largest=largest)
    qt = (qt.select(*keys, "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
                    F.col("quantiles")[2].alias("q3"))
          .withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
          .withColumn("__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    joined = kept.join(qt.select(*keys, "__lo", "__hi"), keys)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("__y") >= F.col("__lo"), F.col("__y"))).alias("whisker_low"),
        F.max(F.when(F.col("__y") <= F.col("__hi"), F.col("__y"))).alias("whisker_high"),
        F.count_if((F.col("__y") < F.col("__lo")) | (F.col("__y") > F.col("__hi"))).alias("outliers"))
    return (qt.join(whiskers, keys)
            .select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def correlation_matrix(df: DataFrame, names: list[str] | None = None,
                       pairs: list[tuple] | None = None, diag: dict | None = None) -> DataFrame:
    """Full Pearson matrix (both orders and the diagonal) from one aggregate.

    ``pairs`` (a, b, r) and ``diag`` {column: 1.0 or None}, when already
    computed, are reused instead of reading the data.
    """
    names = names if names is not None else numeric_columns(df)
    pairs = pairs if pairs is not None else correlation_pairs(df, names)
    r = {(a, b): v for a, b, v in pairs}
    # a column correlates 1 with itself unless it is constant or has < 2 values
    if diag is None:
        diag = {a: v for (a, _b, v) in correlation_pairs_self(df, names)}
    rows = []
    for a in names:
        for b in names:
            if a == b:
                rows.append((a, b, diag.get(a)))
            else:
                rows.append((a, b, r.get((a, b), r.get((b, a)))))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, r double")


def correlation_pairs_self(df: DataFrame, names: list[str]):
    """(a, a, 1.0 or None): 1 where the column has two distinct non-null values."""
    if not names:
        return []
    aggs = []
    for i, n in enumerate(names):
        xv = as_double(n)
        aggs += [F.count(xv).alias(f"c{i}"), F.var_pop(xv).alias(f"v{i}")]
    row = df.agg(*aggs).first()
    return [(n, n, 1.0 if (row[f"c{i}"] or 0) >= 2 and (row[f"v{i}"] or 0) > 0 else None)
            for i, n in enumerate(names)]


def pie_data(df: DataFrame, x: str, k: int = 7) -> DataFrame:
    """The k commonest values and their shares of those k."""
    counts = (df.where(col(x).isNotNull()).groupBy(col(x).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")).withColumn("__g", F.lit(0)))
    top = top_k_per_group(counts, ["__g"], [F.col("count").desc(), F.col("value").asc()], k,
                          salt_on=F.xxhash64("value"))
    total = top.agg(F.sum("count")).first()[0] or 0
    return top.select(F.col("rank").cast("int"), "value", "count",
                      (100.0 * F.col("count") / F.lit(total)).alias("share"))
