"""Removal of repeated strings and passages, against plain searches over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabscope.llm.factor_repeats import remove_repeated_passages
from tabscope.llm.suffix_repeats import remove_earlier_strings

SCHEMA = "doc_id long, text string, source string"


def made_up_texts(seed: int, pieces: int = 40) -> list[tuple]:
    """Random texts that share passages, with a few odd rows; made up for these tests."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(n)) for n in (8, 12, 15, 40, 60, 90)]
    rows = []
    for i in range(pieces):
        parts = []
        for _ in range(rng.randint(0, 5)):
            if rng.random() < 0.5:
                s = rng.choice(shared)
                cut = rng.randint(0, len(s) // 3)
                parts.append(s[cut:len(s) - rng.randint(0, 9)])
            else:
                parts.append(" ".join(word() for _ in range(rng.randint(1, 50))))
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(parts), "s"))
    rows += [(100, None, None), (101, "", "s"), (102, "ab " * 300, "s"), (103, "ab " * 200, "s"), (104, rows[3][1], "s"),
             (105, " \n ", "s"), (106, shared[5] + " " + shared[5], "s")]
    return rows


def strings_by_hand(rows, n):
    first = {}
    data = {i: (t or "").encode() for i, t, _ in rows}
    for i in sorted(data):
        for p in range(len(data[i]) - n + 1):
            first.setdefault(data[i][p:p + n], i)
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - n + 1):
            if first[d[p:p + n]] < i:
                gone[p:p + n] = b"\1" * n
        out[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


def passages_by_hand(rows, n):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    count = Counter(tuple(w[p:p + n]) for w in words for p in range(len(w) - n + 1))
    out = []
    for (i, _, _), w in zip(rows, words, strict=True):
        gone = [False] * len(w)
        for p in range(len(w) - n + 1):
            if count[tuple(w[p:p + n])] > 1:
                gone[p:p + n] = [True] * n
        out.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strings_of_earlier_documents_go(spark, seed):
    rows = made_up_texts(seed)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_earlier_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == strings_by_hand(rows, 50)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_passages_that_occur_twice_go(spark, seed):
    rows = [*made_up_texts(seed), (104, "x", "s")]
    rows += [rows[-3], rows[5]]  # repeated rows count as copies
    found = [(r.doc_id, r.n_words, r.n_removed, r.kept)
             for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert sorted(found) == sorted(passages_by_hand(rows, 35))


def test_empty_tables_and_null_ids(spark):
    for remove in (remove_earlier_strings, remove_repeated_passages):
        assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "made up words that go on for more than fifty bytes in both rows"
    found = remove_earlier_strings(spark.createDataFrame([(None, text, "s"), (7, text, "s")], SCHEMA)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {None: len(text), 7: 0}
