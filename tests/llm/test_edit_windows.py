"""Benchmark items in documents, with texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tabscope.llm import edit_windows
from tabscope.llm.edit_windows import find_items, least_edits, without_items
from tabscope.llm.tokens import text_bytes, word_tokens

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def edits_by_hand(item, text):
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        row = [i + 1]
        for j, b in enumerate(text):
            row.append(min(cost[j + 1] + 1, row[j] + 1, cost[j] + (a != b)))
        cost = row
    return min(cost)


def test_least_edits():
    rng = np.random.default_rng(3)
    for _ in range(20):
        item, text = rng.integers(0, 4, 9), rng.integers(0, 4, 30)
        assert least_edits(item[None, :], np.array([9]), text[None, :])[0][0] == edits_by_hand(item, text)


def test_edited_copies_are_found_and_other_texts_left(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(rng.randint(9, 60)))) for i in range(30)]
    docs, planted = [], {}
    for i in range(400):
        words = [word() for _ in range(rng.randint(0, 150))]
        if i % 4 == 0:
            item = rng.choice(items)
            copy = item[1].split()
            for _ in range(rng.randint(0, len(copy) // 8)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [word()], [copy[at], word()]])
            at = rng.randint(0, len(words))
            words[at:at] = copy
            planted[i] = item[0]
        docs.append((i, " ".join(w.title() if w[0].isascii() else w for w in words), "x"))
    docs += [(1000, None, None), (1001, "", "x"), (1002, "one two", "x"), docs[0], (None, docs[4][1], "x")]
    table = spark.createDataFrame(docs, DOCS).repartition(3)
    bench = spark.createDataFrame([(*r, "x") for r in items] + [(77, None, "x"), (78, "", "x"), (79, "one two", "x")], ITEMS)
    for size in (edit_windows.BLOCK_BYTES, 2000):  # in one block, and in several
        monkeypatch.setattr(edit_windows, "BLOCK_BYTES", size)
        rows = find_items(table, bench).collect()
        found = {(r.doc_id, r.item_id) for r in rows if r.doc_id is not None}
        assert (1002, 79) in found  # too short for edits, but there word for word
        found.remove((1002, 79))
        assert found <= set(planted.items())
        assert len(found) >= 0.98 * len(planted)
        text, item = {d[0]: d[1] for d in docs}, dict(items) | {79: "one two"}
        for r in rows:
            if r.doc_id is not None:
                place = text[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
                assert edits_by_hand(item[r.item_id].split(), place) == r.edits <= 0.2 * len(item[r.item_id].split())
        kept = without_items(table, bench)
        assert kept.schema == table.schema
        assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {i for i, _ in found} - {None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "a b c d e f g h i j", "x")], DOCS)
    assert find_items(docs, items).collect() == find_items(one, items).collect() == []
    assert without_items(one, items).count() == 1


def test_recall_at_the_most_edits(spark):
    rng = np.random.default_rng(9)
    for size in (8, 10, 15, 20):
        items = rng.integers(1 << 40, size=(400, size), dtype=np.uint64)
        text = lambda words: " ".join(f"w{w}" for w in words)
        copies = [edit_windows.edited(item, size // 5, rng) for item in items]
        around = rng.integers(1 << 40, size=(400, 2, 20))
        docs = [(i, " ".join(map(text, (around[i, 0], copies[i], around[i, 1]))), "x") for i in range(400)]
        bench = [(i, text(item), "x") for i, item in enumerate(items)]
        found = find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, ITEMS)).collect()
        assert all(r.doc_id == r.item_id for r in found)
        assert len(found) >= 0.95 * 400, size


def test_short_items_are_found_word_for_word_within_one_text(spark):
    bench = [(1, "Answer forty two", "x"), (2, "yes", "x"), (3, "two the answer", "x")]
    docs = [(1, "the answer forty two", "x"), (2, "the answer is forty two", "x"), (3, "two", "x"), (4, "the answer yes YES", "x")]
    found = find_items(spark.createDataFrame(docs, DOCS).coalesce(1), spark.createDataFrame(bench, ITEMS)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, 3, 0), (4, 2, 2, 1, 0)]
    assert find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, ITEMS), min_words=2).count() == 1


def test_one_very_long_item_among_short_ones():
    rng = np.random.default_rng(2)
    text = lambda n: " ".join(f"w{w}" for w in rng.integers(1 << 40, size=n))
    long = text(20_000)
    index = edit_windows.ItemIndex([(0, long), *((i, text(9)) for i in range(1, 2001))], 1, 0.2, 0.97)
    assert index.flat.nbytes < 400_000  # stored end to end, not padded to the longest
    data, offsets = text_bytes(pa.array([text(50), f"{text(7)} {long} {text(7)}"]))
    assert index.find(word_tokens(data, offsets, lower=True)) == [(1, 0, 7, 20_000, 0)]
