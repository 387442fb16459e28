"""Anomaly detection: feature preparation, robust z-scores, local outlier factor,
isolation forest, a two-component projection and per-row explanations.

* Robust z-scores are pure expressions after three exact-median passes.
* Local outlier factor takes the k nearest neighbours from an index that cuts
  space into cells, then k-distances, reachability, lrd and LOF are joins and
  aggregations over n * k links.
* The isolation forest samples each tree's rows with a per-(row, tree) hash
  (no data replication beyond the sampled rows), grows the 100 small trees in
  one ``applyInPandas`` call per tree, broadcasts them, and scores every row
  with vectorised NumPy in ``mapInPandas``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.columns import as_double, col, numeric_columns, spread
from tabscope.functions.quantiles import column_quantiles, quantile_table
from tabscope.functions.ranking import top_k_per_group
from tabscope.operators.neighbours import nearest
from tabscope.sources.tables import checkpoint_root
from tabscope.session import ship_package

ROW_ID = "__rid"


def default_features(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    """Numeric columns whose lower-cased name neither is nor ends in 'id'."""
    skip = set(exclude or [])
    return [c for c in numeric_columns(df) if not c.lower().endswith("id") and c not in skip]


def anomaly_features(df: DataFrame, key: str | list[str], features: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Key column(s) plus numeric features as doubles, each null set to its column's median.

    Fails when no feature remains.
    """
    keys = [key] if isinstance(key, str) else list(key)
    feats = features if features is not None else default_features(df)
    if not feats:
        raise ValueError("no numeric feature columns remain for anomaly detection")
    meds = column_quantiles(df, feats, [0.5])
    sel = [col(k) for k in keys]
    for f in feats:
        fill = meds[f][0] if meds[f] is not None else 0.0
        sel.append(F.coalesce(as_double(f), F.lit(float(fill))).alias(f))
    return df.select(*sel), feats


def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """(x - mean) / population SD per feature; a constant feature becomes 0."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(col(f)).alias(f"m{i}"), F.stddev_pop(col(f)).alias(f"s{i}")]
    st = df.agg(*aggs).first()
    out = []
    for i, f in enumerate(features):
        m, s = st[f"m{i}"], st[f"s{i}"]
        if m is None or not s or s != s:
            out.append(F.lit(0.0).alias(f))
        else:
            out.append(((col(f) - F.lit(m)) / F.lit(s)).alias(f))
    others = [col(c) for c in df.columns if c not in features]
    return df.select(*others, *out)


def _robust_params(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    meds = {f: v[0] for f, v in column_quantiles(df, features, [0.5]).items()}
    dev = df.select(*[F.abs(col(f) - F.lit(meds[f])).alias(f) for f in features])
    mads = {f: v[0] for f, v in column_quantiles(dev, features, [0.5]).items()}
    return {f: (meds[f], mads[f] if mads[f] else 1e-6) for f in features}


def robust_z_columns(features: list[str], params: dict[str, tuple[float, float]]) -> list:
    """Expressions for each feature's robust z ``0.6745 (x - median) / MAD``."""
    return [(F.lit(0.6745) * (col(f) - F.lit(params[f][0])) / F.lit(params[f][1])).alias(f)
            for f in features]


def robust_zscore(feats: DataFrame, features: list[str], contamination: float = 0.05) -> DataFrame:
    """Row score = largest |robust z|; flagged when score >= the (1 - contamination) quantile.

    Returns the input columns plus ``score`` and ``is_anomaly``.
    """
    params = _robust_params(feats, features)
    z = robust_z_columns(features, params)
    scored = feats.withColumn("score", F.greatest(*[F.abs(e) for e in z]) if len(z) > 1 else F.abs(z[0]))
    thr = quantile_table(scored.select("score"), [], "score", [1.0 - contamination]).first()
    threshold = thr["quantiles"][0] if thr else None
    return scored.withColumn("is_anomaly", F.col("score") >= F.lit(threshold))


def explain_anomalies(feats: DataFrame, features: list[str], contamination: float = 0.05) -> DataFrame:
    """For flagged rows: the feature with the largest |robust z| (first on ties) and its signed z."""
    params = _robust_params(feats, features)
    zs = robust_z_columns(features, params)
    score = F.greatest(*[F.abs(e) for e in zs]) if len(zs) > 1 else F.abs(zs[0])
    scored = feats.withColumn("score", score)
    threshold = quantile_table(scored.select("score"), [], "score", [1.0 - contamination]).first()["quantiles"][0]
    flagged = scored.where(F.col("score") >= F.lit(threshold))
    # pick the first feature reaching the row's largest |z|
    cands = F.array(*[F.struct(F.abs(e).alias("a"), F.lit(-i).alias("neg_pos"), F.lit(f).alias("f"),
                               e.alias("z")) for i, (f, e) in enumerate(zip(features, zs))])
    best = F.array_max(cands)
    keys = [c for c in feats.columns if c not in features]
    return flagged.select(*[col(k) for k in keys], best.getField("f").alias("top_feature"),
                          best.getField("z").alias("top_z"))


@dataclass
class ScanSummary:
    """Totals of a detector run."""

    rows: int
    flagged: int
    flagged_pct: float
    features: list[str]


def scan_summary(scored: DataFrame, features: list[str]) -> ScanSummary:
    """Rows, flagged rows and flagged percentage (2 decimals)."""
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anomaly").alias("f")).first()
    pct = round(100.0 * r["f"] / r["n"], 2) if r["n"] else 0.0
    return ScanSummary(r["n"], r["f"], pct, features)


def write_summary(spark: SparkSession, summary: ScanSummary, path: str) -> None:
    """Store the totals of a detector run and the features it used as a table of one row."""
    row = [(summary.rows, summary.flagged, summary.flagged_pct, summary.features)]
    spark.createDataFrame(row, "rows bigint, flagged bigint, flagged_pct double, features array<string>").write.parquet(path)


# --------------------------------------------------------------------------- LOF

def with_row_ids(df: DataFrame) -> DataFrame:
    """Attach a unique row id and cut the lineage so the id is stable on recompute."""
    checkpoint_root(df.sparkSession)
    return df.withColumn(ROW_ID, F.monotonically_increasing_id()).checkpoint()


def local_outlier_factor(points: DataFrame, features: list[str], tie: str, k: int = 20,
                         contamination: float = 0.05, slack: float = 0.0) -> DataFrame:
    """LOF of every point on standardized features; flagged when lof > (1 - contamination) quantile.

    ``points`` must carry a unique ``__rid`` (see :func:`with_row_ids`). With ``slack``
    above 0 the search skips cells that could improve the k-th distance only a little,
    which saves work and changes few values (see :func:`neighbours.nearest`).
    Returns ``__rid``, ``lof`` and ``is_anomaly``.

    Of many points in one place, the first k are the neighbours of all others there. So
    only the first k + 1 are searched, and the rest share the value of the last.
    """
    keep = k + 1
    place = [col(f) for f in features]
    thinned = top_k_per_group(points.select(ROW_ID, col(tie).cast("double").alias("__tie"), *place), features,
                              [F.col("__tie").asc(), F.col(ROW_ID).asc()], keep, "__copy", salt_on=F.col(ROW_ID)).checkpoint()
    near = nearest(thinned, features, k, ROW_ID, "__tie", slack).select(F.col("rid").alias(ROW_ID), "near")
    links = near.select(ROW_ID, F.element_at("near", -1)["d"].alias("kdist"), F.explode("near").alias("to"))
    links = spread(links.select(ROW_ID, "kdist", F.col("to.nid").alias("nid"), F.col("to.d").alias("d")), k * thinned.count(), ["nid"])
    far = near.select(F.col(ROW_ID).alias("nid"), F.element_at("near", -1)["d"].alias("kdist"))
    lrd = (links.drop("kdist").join(far, "nid").groupBy(ROW_ID)
           .agg((1.0 / (F.avg(F.greatest("kdist", "d")) + F.lit(1e-10))).alias("lrd"))).checkpoint()
    lof = (links.join(lrd.select(F.col(ROW_ID).alias("nid"), F.col("lrd").alias("nlrd")), "nid")
           .groupBy(ROW_ID).agg(F.avg("nlrd").alias("mean_nlrd")).join(lrd, ROW_ID)
           .select(ROW_ID, (F.col("mean_nlrd") / F.col("lrd")).alias("lof")))
    crowded = thinned.where(F.col("__copy") == keep)
    if not crowded.isEmpty():
        shared = crowded.join(lof, ROW_ID).select(*place, F.col("lof").alias("shared"))
        lof = (points.select(ROW_ID, *place).join(lof, ROW_ID, "left").join(shared, features, "left")
               .select(ROW_ID, F.coalesce("lof", "shared").alias("lof")))
    lof = lof.checkpoint()
    thr = quantile_table(lof.select("lof"), [], "lof", [1.0 - contamination]).first()
    return lof.withColumn("is_anomaly", F.col("lof") > F.lit(thr["quantiles"][0] if thr else None))


# ------------------------------------------------------------- isolation forest

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> dict:
    """One isolation tree as flat arrays: feature, threshold, left, right, size (-1 = leaf)."""
    feat, thr, left, right, size = [], [], [], [], []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= depth_limit or len(idx) <= 1:
            return node
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return node
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feat[node], thr[node] = f, t
        li = build(idx[go_left], depth + 1)
        ri = build(idx[~go_left], depth + 1)
        left[node], right[node] = li, ri
        return node

    build(np.arange(len(x)), 0)
    return {"feature": feat, "threshold": thr, "left": left, "right": right, "size": size}


def path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    """Path length of each row in one tree, plus c(size) at the leaf."""
    feat = np.asarray(tree["feature"])
    thr = np.asarray(tree["threshold"])
    left = np.asarray(tree["left"])
    right = np.asarray(tree["right"])
    size = np.asarray(tree["size"])
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = feat[node[idx]]
        go_left = x[idx, f] < thr[node[idx]]
        node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
        depth[idx] += 1
        active = feat[node] >= 0
    leaf_c = np.array([_c(s) for s in size])
    return depth + leaf_c[node]


def isolation_forest(points: DataFrame, features: list[str], trees: int = 100, sample: int = 256,
                     contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Isolation-forest score ``2^(-mean path / c(psi))`` of every row and the flag
    ``score > (1 - contamination) quantile``. ``points`` must carry ``__rid``."""
    spark = points.sparkSession
    ship_package(spark)
    n = points.count()
    psi = min(sample, n)
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    # every row draws one uniform key per tree; a tree takes the psi smallest keys
    frac = min(1.0, 4.0 * psi / max(n, 1) + 1e-9)

    def u(t):
        return F.pmod(F.xxhash64(F.col(ROW_ID), t, F.lit(seed)), F.lit(1 << 40)).cast("double") / float(1 << 40)

    cand = (points.withColumn("__trees", F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                                                 lambda t: u(t) < F.lit(frac)))
            .select(ROW_ID, *[col(f) for f in features], F.explode("__trees").alias("tree"))
            .withColumn("__u", u(F.col("tree"))))
    picked = top_k_per_group(cand, ["tree"], [F.col("__u").asc(), F.col(ROW_ID).asc()], psi,
                             salt_on=F.col(ROW_ID))
    feats = list(features)
    tree_schema = ("tree int, feature array<int>, threshold array<double>, left array<int>, "
                   "right array<int>, size array<int>")

    def grow(pdf):
        import pandas as pd
        t = int(pdf["tree"].iloc[0])
        x = pdf.sort_values(ROW_ID)[feats].to_numpy(dtype=float)
        tr = grow_tree(x, np.random.default_rng([seed, t]), limit)
        return pd.DataFrame({"tree": [t], **{k: [v] for k, v in tr.items()}})

    # an explicit partition count keeps the tree builds spread over the cores
    sample = picked.select("tree", ROW_ID, *feats).repartition(
        min(trees, spark.sparkContext.defaultParallelism * 4), "tree")
    forest = sample.groupBy("tree").applyInPandas(grow, tree_schema).collect()
    model = [r.asDict() for r in forest]
    bc = spark.sparkContext.broadcast(model)
    cpsi = _c(psi)
    out_schema = T.StructType([f for f in points.schema.fields] + [T.StructField("score", T.DoubleType())])

    def score(batches):
        trees_ = bc.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for tr in trees_:
                total += path_lengths(x, tr)
            mean = total / max(len(trees_), 1)
            pdf = pdf.copy()
            pdf["score"] = np.power(2.0, -mean / cpsi) if cpsi > 0 else 1.0
            yield pdf

    rows = points
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        # scoring costs the same for every row: spread few large partitions over all cores
        rows = rows.repartition(cores)
    scored = rows.mapInPandas(score, out_schema).checkpoint()
    thr = quantile_table(scored.select("score"), [], "score", [1.0 - contamination]).first()["quantiles"][0]
    return scored.withColumn("is_anomaly", F.col("score") > F.lit(thr))


# ------------------------------------------------------------------- projection

def principal_components(std: DataFrame, features: list[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenvectors (columns) and explained-variance shares of the sample covariance.

    The p x p covariance is one aggregate of ``covar_samp``; the eigen
    decomposition of that small matrix runs on the driver. Each component's
    sign makes its largest-magnitude loading positive.
    """
    p = len(features)
    aggs = [F.covar_samp(col(a), col(b)).alias(f"c{i}_{j}")
            for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    row = std.agg(*aggs).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    total = vals.sum()
    shares = vals / total if total > 0 else np.zeros_like(vals)
    return vecs[:, :k], shares[:k]


def anomaly_projection(std: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Two principal-component scores per row with explained-variance shares.

    With two or fewer features the standardized values themselves are returned
    as pc1 and pc2.
    """
    if len(features) <= 2:
        f2 = features + features[:1] * (2 - len(features))
        return std.select(*[col(k) for k in keys], col(f2[0]).alias("pc1"), col(f2[1]).alias("pc2"),
                          F.lit(None).cast("double").alias("explained_1"),
                          F.lit(None).cast("double").alias("explained_2"))
    vecs, shares = principal_components(std, features)
    pcs = []
    for j in range(2):
        expr = F.lit(0.0)
        for i, f in enumerate(features):
            expr = expr + col(f) * F.lit(float(vecs[i, j]))
        pcs.append(expr.alias(f"pc{j + 1}"))
    return std.select(*[col(k) for k in keys], *pcs, F.lit(float(shares[0])).alias("explained_1"),
                      F.lit(float(shares[1])).alias("explained_2"))


@dataclass
class Detection:
    """Result of :func:`detect_anomalies`: per-row scores, totals and the first flagged rows."""

    scored: DataFrame
    summary: ScanSummary
    first_flagged: DataFrame


def detect_anomalies(df: DataFrame, key: str, method: str = "isolation_forest",
                     contamination: float = 0.05, features: list[str] | None = None,
                     sample_rows: int = 50) -> Detection:
    """Run one detector end to end on a table keyed by ``key``.

    ``method`` is isolation_forest, lof or robust_z. Returns every row's score
    and flag, the totals (rows, flagged, flagged %, features), and the first
    ``sample_rows`` flagged rows in key order with their original columns.
    """
    feats, names = anomaly_features(df, key, features)
    if method == "robust_z":
        checkpoint_root(df.sparkSession)
        scored = robust_zscore(feats.checkpoint(), names, contamination).select(key, "score", "is_anomaly")
    else:
        points = with_row_ids(standardize(feats, names))
        if method == "lof":
            res = local_outlier_factor(points, names, tie=key, contamination=contamination)
            scored = (points.select(ROW_ID, key).join(res, ROW_ID)
                      .select(key, F.col("lof").alias("score"), "is_anomaly"))
        elif method == "isolation_forest":
            scored = isolation_forest(points, names, contamination=contamination).select(key, "score", "is_anomaly")
        else:
            raise ValueError(f"unknown method {method!r}")
    scored = scored.checkpoint()
    flagged_keys = scored.where("is_anomaly").select(key).distinct()
    first = (df.join(flagged_keys, key, "left_semi").orderBy(col(key).asc_nulls_last()).limit(sample_rows))
    return Detection(scored, scan_summary(scored, names), first)
