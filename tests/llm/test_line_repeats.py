"""Removal of repeated lines, against all pairs compared by hand."""

from __future__ import annotations

import random

import pytest

from tabscope.llm import line_repeats
from tabscope.llm.line_repeats import drop_repeated_lines

SCHEMA = "doc_id long, text string, key string, n_chars long"


def one_edit_at_most(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


@pytest.mark.parametrize("root", [16, 1])
def test_lines_equal_those_left_by_all_pairs(spark, monkeypatch, root):
    monkeypatch.setattr(line_repeats, "_ROOT", root)
    rng = random.Random(root)
    line = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    pool = [line(rng.choice([0, 3, 6, 7, 8, 12, 13, 40])) for _ in range(25)]
    docs = []
    for i in range(60):  # lines made up for this test, some with an edit
        lines = []
        for _ in range(rng.randint(1, 9)):
            s = rng.choice(pool)
            at = rng.randint(0, len(s))
            lines.append(rng.choice([s, s[:at] + "x" + s[at:], s[:at] + s[at + 1:], s[:at] + "y" + s[at + 1:], line(15)]))
        docs.append((i * 37 % 61, "\n".join(lines), "k", i))
    docs += [(100, None, "k", 0), (101, "", "k", 0), (102, "\n", None, None)]
    found = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(4), min_chars=6)
    assert found.columns == ["doc_id", "text", "key", "n_chars", "n_lines", "n_removed"]
    every = [(i, k, s) for i, t, *_ in sorted(docs) for k, s in enumerate((t or "").split("\n"))]
    gone = {(i, k) for n, (i, k, s) in enumerate(every) if len(s) >= 6 and any(len(o) >= 6 and one_edit_at_most(o, s) for *_, o in every[:n])}
    for r in found.collect():
        text = next(t for i, t, *_ in docs if i == r.doc_id)
        left = [s for k, s in enumerate((text or "").split("\n")) if (r.doc_id, k) not in gone]
        assert r.text == (None if text is None else "\n".join(left)), r.doc_id
        assert r.n_removed == sum(i == r.doc_id for i, _ in gone)


def test_odd_tables(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    row = (5, "a line that is long enough", "k", 1)
    found = drop_repeated_lines(spark.createDataFrame([row, row, (None, row[1] + "s", "k", 2)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 1), (5, 0), (5, 0)]
