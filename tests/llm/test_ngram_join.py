"""Groups of similar documents, against all pairs compared by hand."""

from __future__ import annotations

import random
import re
import secrets

import numpy as np
import pyarrow as pa
import pytest

from tabscope.llm import ngram_join
from tabscope.llm.graph import components
from tabscope.llm.ngram_join import overlaps, similar_groups

SCHEMA = "doc_id long, text string, component_id string"


def sets_by_hand(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups_by_hand(rows, n, percent):
    sets = [sets_by_hand(r[1], n) for r in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, r in enumerate(rows):
        least[top(i)] = min(least.get(top(i), r[0]), r[0])
    return sorted((r[0], len(sets[i]), least[top(i)]) for i, r in enumerate(rows))


@pytest.mark.parametrize(("n", "percent", "tile"), [(4, 85, 1024), (5, 80, 7)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, n, percent, tile):
    monkeypatch.setattr(ngram_join, "_TILE", tile)
    rng = random.Random(n)
    word = lambda: "".join(rng.choice("abcdefghÉ") for _ in range(4))
    rows = []
    for i in range(12):  # texts made up for this test, with edited copies in chains
        words = [word() for _ in range(rng.choice([3, 5, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 6, 25])):
            rows.append((len(rows) * 7 % 1009, " ".join(words).upper() if rng.random() < 0.2 else "\n".join(words), "x"))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
    rows += [(2000, None, None), (2001, "", "x"), (2002, " \t", "x"), (2003, "one", "x"), (2004, "ONE ", "x"), rows[4], rows[4]]
    found = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), words=n, percent=percent)
    assert sorted(map(tuple, found.collect())) == groups_by_hand(rows, n, percent)


def test_no_rows_and_null_ids(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    found = similar_groups(spark.createDataFrame([(None, "a b", "x"), (5, "a b", "x"), (None, "c", "x")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5)]


def test_overlaps_add_up_over_fragments(monkeypatch):
    monkeypatch.setattr(ngram_join, "_FRAGMENT_COLUMNS", 3)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40, rng.integers(0, 30)).astype(np.uint64)) for _ in range(9)]
    assert overlaps(sets[:4], sets[4:]).tolist() == [[len(np.intersect1d(a, b)) for b in sets[4:]] for a in sets[:4]]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_components_of_edges_that_differ_when_computed_again(spark):
    def stars(batches):
        for batch in batches:
            for first in batch["id"].to_pylist():
                center = first + secrets.randbelow(10)
                yield pa.RecordBatch.from_pylist([{"a": center, "b": first + i} for i in range(10)])

    found = components(spark.range(0, 300, 10, 3).mapInArrow(stars, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, i // 10 * 10) for i in range(300)]


def test_links_do_not_depend_on_the_order_of_rows():
    grams = np.arange(50, dtype=np.uint64).tobytes()
    rows = [{"node": n, "root": 1, "first": 0, "second": 0, "tile": 0, "grams": grams} for n in (5, 1, 9, 3)]
    link = ngram_join._links(80)
    assert link(pa.Table.from_pylist(rows)).equals(link(pa.Table.from_pylist(rows[::-1])))
