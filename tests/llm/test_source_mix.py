"""Mixed order of sources."""

from __future__ import annotations

from collections import Counter
from itertools import islice

import pytest

from tabscope.llm.source_mix import mix_sources, schedule, tempered_weights

SCHEMA = "doc_id long, source string, mix_part string, text string"


@pytest.mark.parametrize("weights", [[1], [0.5, 0.3, 0.2], [(i + 1) ** 3 for i in range(40)], [1] * 500, [1] * 700, [19 / 2] + [1] * 19, [1, 0.0001]])
def test_no_source_is_a_block_off_its_share(weights):
    total, slots = sum(weights), 30_000
    done = [0] * len(weights)
    for n, (k, i) in enumerate(islice(schedule([(w, slots) for w in weights]), slots), 1):
        assert i == done[k]
        done[k] += 1
        assert abs(done[k] - n * weights[k] / total) < 1 + 1e-6
        if n % 97 == 0:
            assert all(abs(d - n * w / total) < 1 + 1e-6 for d, w in zip(done, weights, strict=True))


def test_the_others_go_on_in_proportion_when_a_source_runs_out():
    plan = list(schedule([(2, 10), (1, 300), (3, 900), (1, 1)]))
    assert sorted(plan) == [(k, i) for k, n in enumerate((10, 300, 900, 1)) for i in range(n)]
    late = [k for k, _ in plan[100:1100]]
    assert all(abs(late[:n].count(1) - n / 4) < 2 for n in range(1, 1001))


def test_every_source_has_its_own_weight(spark):
    docs = spark.createDataFrame([(i * 1000 + k, f"s{i}", None, "t") for i in range(600) for k in range(1 + i % 2 * 3)], SCHEMA)
    weights = tempered_weights(docs)
    assert weights == {f"s{i}": 1.0 + i % 2 for i in range(600)}
    assert mix_sources(docs, weights, block_rows=1).count() == 1500


def test_mixed_rows_hold_the_weights_and_none_is_lost(spark):
    docs = [(i, "big" if i % 3 else ["x", "y", None][i % 9 // 3], None, "t") for i in range(3000)] + [(None, "big", "p", None), (5, "big", None, "t"), (5, "big", None, "t")]
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    weights = {"big": 2, "x": 1, None: 1}
    rows = mix_sources(table, weights, block_rows=10).collect()
    assert Counter(tuple(r)[:4] for r in rows) == Counter(docs)
    assert [(r.mix_slot, r.mix_row) for r in rows] == sorted({(r.mix_slot, r.mix_row) for r in rows})
    blocks = [{"big": "big", "x": "x"}.get(r.source) for r in rows if r.mix_row == 0]
    for n in range(1, 120):
        count = Counter(blocks[:n])
        assert all(abs(count[s] - n * w / 4) < 1.01 for s, w in weights.items())


def test_weights_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tempered_weights(empty) == {}
    assert mix_sources(empty, {}).collect() == []
    some = spark.createDataFrame([(i, "a" if i < 4 else None, None, "t") for i in range(5)], SCHEMA)
    assert tempered_weights(some) == {"a": 2.0, None: 1.0}
