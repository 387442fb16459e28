"""Moment-based statistics as aggregate expressions.

Spark's ``skewness`` and ``kurtosis`` are the population values g1 and g2;
the sample-adjusted versions used by common data tools are derived here.
Pearson correlation uses ``regr_sxy``/``regr_sxx``/``regr_syy``, which skip
incomplete pairs and never divide by zero (``try_divide``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjusted_skew(g1: Column, n: Column) -> Column:
    """Adjusted Fisher-Pearson skew ``g1 sqrt(n(n-1)) / (n-2)``; 0 when n <= 2 or constant."""
    n = n.cast("double")
    adj = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n <= 2) | g1.isNull() | F.isnan(g1), F.lit(0.0)).otherwise(adj)


def adjusted_kurtosis(g2: Column, n: Column) -> Column:
    """Sample excess kurtosis ``((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``; 0 when n <= 3 or constant."""
    n = n.cast("double")
    adj = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when((n <= 3) | g2.isNull() | F.isnan(g2), F.lit(0.0)).otherwise(adj)


def pair_aggregates(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates from which the Pearson r of (x, y) over complete pairs follows."""
    return [
        F.regr_count(y, x).alias(f"{prefix}_n"),
        F.regr_sxy(y, x).alias(f"{prefix}_sxy"),
        F.regr_sxx(y, x).alias(f"{prefix}_sxx"),
        F.regr_syy(y, x).alias(f"{prefix}_syy"),
    ]


def pearson_from(n, sxy, sxx, syy) -> float | None:
    """Pearson r from co-moment sums; None when undefined (n < 2 or a constant side)."""
    if n is None or n < 2 or sxx is None or syy is None or sxx <= 0 or syy <= 0:
        return None
    r = sxy / (sxx * syy) ** 0.5
    return max(-1.0, min(1.0, r))


def pair_comoments(df: DataFrame, names: list[str], shift: dict[str, float]) -> dict[tuple[str, str], tuple]:
    """Pairwise-complete co-moments of every pair of numeric columns in one pass.

    Each partition accumulates, with NumPy over its Arrow batches, the count
    and the shifted sums of a, b, ab, a^2 and b^2 over rows where both are
    present (a p x p matrix per statistic); Spark then sums the partition
    results per pair. Shifting by a value near the mean (``shift``) keeps the
    sums well conditioned. Least and greatest values tell columns that are constant
    on the shared rows, whose sum of squares is exactly 0 then.
    Returns {(a, b): (n, sxy, sxx, syy)} for a before b.
    """
    import numpy as np
    import pandas as pd

    from tabscope.session import ship_package

    ship_package(df.sparkSession)
    p = len(names)
    k = np.array([float(shift.get(n) or 0.0) for n in names])
    cols = [F.nanvl(F.col("`" + n.replace("`", "``") + "`").cast("double"), F.lit(None).cast("double"))
            .alias(f"c{i}") for i, n in enumerate(names)]

    def accumulate(batches):
        acc = None
        low, high = np.full((p, p), np.inf), np.full((p, p), -np.inf)  # of column i where j is present
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - k
            ok = ~np.isnan(x)
            okf = ok.astype(float)
            xz = np.where(ok, x, 0.0)
            cur = np.stack([okf.T @ okf, xz.T @ okf, xz.T @ xz, (xz * xz).T @ okf])
            acc = cur if acc is None else acc + cur
            least, most = np.where(ok, x, np.inf), np.where(ok, x, -np.inf)
            np.minimum(low, least.min(axis=0, initial=np.inf)[:, None], where=ok.all(axis=0), out=low)
            np.maximum(high, most.max(axis=0, initial=-np.inf)[:, None], where=ok.all(axis=0), out=high)
            for j in np.flatnonzero(~ok.all(axis=0)):
                low[:, j] = np.minimum(low[:, j], least[ok[:, j]].min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], most[ok[:, j]].max(axis=0, initial=-np.inf))
        if acc is not None:
            i, j = np.triu_indices(p, 1)
            yield pd.DataFrame({"i": i, "j": j, "n": acc[0][i, j], "sa": acc[1][i, j], "sb": acc[1][j, i],
                                "sab": acc[2][i, j], "saa": acc[3][i, j], "sbb": acc[3][j, i],
                                "la": low[i, j], "ha": high[i, j], "lb": low[j, i], "hb": high[j, i]})

    parts = df.select(*cols).mapInPandas(
        accumulate, "i int, j int, n double, sa double, sb double, sab double, saa double, sbb double, "
                    "la double, ha double, lb double, hb double")
    sums = [F.sum(c).alias(c) for c in ("n", "sa", "sb", "sab", "saa", "sbb")]
    ends = [f(c).alias(c) for f, c in ((F.min, "la"), (F.max, "ha"), (F.min, "lb"), (F.max, "hb"))]
    out = {}
    for r in parts.groupBy("i", "j").agg(*sums, *ends).collect():
        n, sa, sb = r["n"], r["sa"], r["sb"]
        if n:
            sxy = r["sab"] - sa * sb / n
            sxx = 0.0 if r["la"] == r["ha"] else r["saa"] - sa * sa / n
            syy = 0.0 if r["lb"] == r["hb"] else r["sbb"] - sb * sb / n
        else:
            sxy = sxx = syy = None
        out[(names[r["i"]], names[r["j"]])] = (int(n or 0), sxy, sxx, syy)
    return out
