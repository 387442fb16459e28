"""Distribution tails, exact quantiles, mid-ranks and salted top-k against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabscope.functions import distributions as dist
from tabscope.functions.moments import pair_comoments, pearson_from
from tabscope.functions.quantiles import column_quantiles, quantile_table
from tabscope.functions.ranking import top_k_per_group, value_mid_ranks
from tabscope.operators.profile import table_stats


def test_t_with_one_degree_is_cauchy():
    for t in [0.3, 1.0, 2.5, 10.0]:
        assert dist.t_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9)


def test_chi_square_two_degrees_is_exponential():
    for x in [0.1, 1.0, 5.0, 30.0]:
        assert dist.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)


def test_f_with_one_numerator_degree_is_t_squared():
    for t, d in [(0.5, 3), (2.0, 10), (4.0, 50)]:
        assert dist.f_sf(t * t, 1, d) == pytest.approx(dist.t_two_sided(t, d), rel=1e-9)


def test_normal_quantile_round_trip():
    for p in [1e-6, 0.01, 0.3, 0.5, 0.975, 0.999999]:
        assert dist.norm_cdf(dist.norm_ppf(p)) == pytest.approx(p, rel=1e-9, abs=1e-15)


def test_shapiro_wilk_behaviour():
    rng = np.random.default_rng(1)
    w_norm, p_norm = dist.shapiro_wilk(rng.normal(size=300).tolist())
    w_exp, p_exp = dist.shapiro_wilk(rng.exponential(size=300).tolist())
    assert 0.98 < w_norm <= 1.0 and p_norm > 0.01
    assert w_exp < 0.95 and p_exp < 1e-6
    assert dist.shapiro_wilk([1.0, 1.0, 1.0]) == (None, None)
    assert dist.shapiro_wilk([1.0, 2.0]) == (None, None)
    w3, p3 = dist.shapiro_wilk([1.0, 2.0, 4.0])
    assert 0.75 <= w3 <= 1 and 0 <= p3 <= 1


def test_exact_mann_whitney_small_samples():
    # all 126 arrangements of 4 vs 5 values; U = 0 is the single most extreme one
    assert dist.mann_whitney_exact_sf(0, 4, 5) == pytest.approx(2 / 126)
    assert dist.mann_whitney_exact_sf(10, 4, 5) == pytest.approx(1.0)


def _pandas_quantile(values, p):
    return float(pd.Series(values).quantile(p, interpolation="linear"))


@pytest.mark.parametrize("limit", [10 ** 9, 50])
def test_quantile_table_matches_pandas_on_both_plans(spark, limit):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "hot"]:
        n = 3000 if g == "hot" else 301
        for _ in range(n):
            # repeated values and a heavy tail
            v = rng.choice([0.0, 0.0, 1.5, 2.0]) if rng.random() < 0.3 else rng.paretovariate(1.2)
            rows.append((g, v))
    rows += [("a", None), ("single", 5.0)] + [(None, float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r["g"]: r["quantiles"] for r in
           quantile_table(df, ["g"], "v", probs, direct_limit=limit).collect()}
    for g in ["a", "b", "hot", "single", None]:
        vals = [v for gg, v in rows if gg == g and v is not None]
        for p, q in zip(probs, got[g]):
            assert q == pytest.approx(_pandas_quantile(vals, p), rel=1e-12, abs=1e-12)


def test_column_quantiles_all_null_and_refined(spark):
    df = spark.createDataFrame([(float(i % 97), None) for i in range(500)], "x double, y double")
    qs = column_quantiles(df, ["x", "y"], [0.5], direct_limit=100)
    assert qs["y"] is None
    assert qs["x"][0] == pytest.approx(_pandas_quantile([float(i % 97) for i in range(500)], 0.5))


def test_mid_ranks_match_pandas(spark):
    rng = random.Random(3)
    vals = [rng.choice(range(40)) for _ in range(2000)]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    counts = df.groupBy("x").agg(F.count(F.lit(1)).alias("count"))
    ranks = {r["x"]: r["mid_rank"] for r in value_mid_ranks(counts, "x", parts=5).collect()}
    expected = pd.Series(vals, dtype=float).rank(method="average")
    for v, r in zip(vals, expected):
        assert ranks[float(v)] == pytest.approx(r)


def test_salted_top_k_equals_full_sort(spark):
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randrange(5)}", rng.randrange(1000), i)
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    got = {(r["g"], r["rank"]): r["id"] for r in
           top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 7,
                           salt_buckets=8).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7]
        for k, r in enumerate(ordered, start=1):
            assert got[(g, k)] == r[2]


def test_wide_aggregates_split_into_passes_give_the_same_answer(spark, monkeypatch):
    from tabscope.functions import columns
    from tabscope.operators.profile import table_stats
    rng = random.Random(5)
    rows = [tuple(rng.choice([None, rng.gauss(0, 1)]) for _ in range(12)) for _ in range(300)]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(12)))
    whole = table_stats(df, categorical=[], fences=False)
    monkeypatch.setattr(columns, "MAX_AGG_FIELDS", 10)
    split = table_stats(df, categorical=[], fences=False)
    assert whole.nulls == split.nulls
    for c in whole.moments:
        for key, v in whole.moments[c].items():
            assert split.moments[c][key] == pytest.approx(v)


def test_ranked_quantiles_of_many_distinct_values(spark):
    values = spark.range(200_000).select((F.col("id") * 7919 % 200_003).cast("double").alias("v"))
    found = quantile_table(values, [], "v", [0.1, 0.5, 0.999], direct_limit=1).first()
    expected = values.toPandas().v.quantile([0.1, 0.5, 0.999])
    assert found["n"] == 200_000 and found["quantiles"] == pytest.approx(list(expected), rel=1e-12)


def test_pairs_with_a_side_that_is_constant_on_shared_rows(spark):
    rows = [(0.1 + 0.2, float(i), i / 3) for i in range(10)] + [(5.0, None, 1.0), (None, 3.0, 2.0)]
    found = pair_comoments(spark.createDataFrame(rows, "a double, b double, c double").repartition(3), ["a", "b", "c"], {"a": 1.7})
    assert pearson_from(*found["a", "b"]) is None
    assert pearson_from(*found["a", "c"]) is not None
    assert pearson_from(*found["b", "c"]) == pytest.approx(pd.DataFrame(rows)[[1, 2]].corr().iloc[0, 1])


def test_distinct_counts_of_large_whole_numbers(spark):
    df = spark.createDataFrame([(2 ** 53,), (2 ** 53 + 1,), (2 ** 53 + 1,)], "n long")
    assert table_stats(df, numeric_distinct=True).distinct["n"] == 2
