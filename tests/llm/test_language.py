"""Language identification on held-out rows and on odd ones."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tabscope.llm.language import declared_language, identify_languages

SCHEMA = "doc_id long, text string, lang string, source string, language string"


def test_accuracy_without_the_declared_language(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    hidden = F.when(F.col("doc_id") % 2 == 0, F.col("lang"))  # the other half is held out
    found = identify_languages(docs, declared=hidden).where("doc_id % 2 = 1").groupBy((F.col("language") == F.col("lang")).alias("right")).count().collect()
    count = {r["right"]: r["count"] for r in found}
    assert count[True] >= 0.98 * sum(count.values())


def test_origin_decides_short_texts_and_odd_rows_are_unknown(spark):
    english, german = "the cat and the dog went to the house with them ", "der hund und die katze gingen mit ihnen in das haus "
    rows = [(i, english * 3, "en", f"https://www.site{i % 3}.co.uk/a", None) for i in range(60)]
    rows += [(100 + i, german * 3, "de-AT", f"http://blog{i % 3}.haus.de/b?c", None) for i in range(60)]
    rows += [(200, "hand", None, "https://blog1.haus.de/x", None), (201, "hand", None, "www.site1.co.uk", None), (202, None, "en", None, None),
             (203, "", None, None, "x"), (204, "世界和平" * 30, None, None, None), rows[0], (None, english, None, None, None)]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), url=F.col("source"))
    assert found.columns == ["doc_id", "text", "lang", "source", "language", "language_probability"]
    assert found.count() == len(rows)
    by_id = {r.doc_id: r.language for r in found.collect()}
    assert [by_id[i] for i in (0, 100, 200, 201, 202, 203, 204, None)] == ["en", "de", "de", "en", "und", "und", "und", "en"]
    assert identify_languages(spark.createDataFrame([], SCHEMA)).collect() == []
    assert {r.language for r in identify_languages(spark.createDataFrame([(1, "abc def", None, None, None)], SCHEMA)).collect()} == {"und"}


def test_rare_languages_among_many_are_known_and_junk_is_not(spark):
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 6)))
    # languages, words and junk are made up for this test
    words = {f"q{chr(97 + i // 26)}{chr(97 + i % 26)}": [word(rng.sample("abcdefghijklmnopqrstuvwxyz", 9)) for _ in range(40)] for i in range(110)}
    text = lambda code: " ".join(rng.choices(words[code], k=60))
    rows = [(text("qaa"), "qaa", "qaa") for _ in range(1500)] + [(text(c), c, c) for c in words for _ in range(3)]
    rows += [(text(c), None, c) for c in words] + [("".join(chr(rng.randint(33, 126)) for _ in range(400)), None, "und") for _ in range(40)]
    rows += [("lorem ipsum dolor sit amet " * 9, "la", "la")] * 300
    docs = spark.createDataFrame([(i, t, d, None, w) for i, (t, d, w) in enumerate(rows)], "doc_id long, text string, lang string, source string, want string")
    assert identify_languages(docs, fit_rows=20).where("language <> want").select("want", "language").collect() == []


def test_declared_language(spark):
    pages = [("<html lang=en-GB>",), ("<!doctype html><HTML class='x' lang='fr'>",), ("<p lang=de>",), (None,)]
    assert [r[0] for r in spark.createDataFrame(pages, "html string").select(declared_language(F.col("html"))).collect()] == ["en", "fr", None, None]
