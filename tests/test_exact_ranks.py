"""Ranks, exact p-values and null cells that have to be right at any size."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabscope.functions.distributions import mann_whitney_exact_sf
from tabscope.functions.ranking import value_mid_ranks


def test_mid_ranks_of_many_distinct_values(spark):
    counts = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("v"), (F.col("id") % 3 + 1).alias("count"))
    found = value_mid_ranks(counts, "v", parts=8).toPandas().sort_values("v")
    below = found["count"].cumsum() - found["count"]
    assert (found["mid_rank"] == below + (found["count"] + 1) / 2).all()


def test_exact_mann_whitney():
    ranks = range(9)
    for u in range(19):
        every = [sum(c) - 3 for c in combinations(ranks, 3)]
        more = sum(x >= max(u, 18 - u) for x in every)
        assert mann_whitney_exact_sf(u, 3, 6) == pytest.approx(min(1, 2 * more / len(every)))
    assert 0 < mann_whitney_exact_sf(3000, 5, 2000) < 1
