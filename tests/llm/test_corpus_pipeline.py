"""Each stage of the corpus pipeline on small documents, and whole runs over them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tabscope.sources.tables import work_dir

WORDS = ("the of and to in that it is was for on are as with his they at be this from have or by one had not but what all "
         "were when we there can an your which their said if do will each about how up out them then she many some so").split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, first int, n_removed int"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    made = [rng.choice(WORDS) if i % 2 else "".join(rng.choices("abcdefghiklmnoprstuvw", k=6)) for i in range(words)]
    return "\n".join(" ".join(made[i:i + 20]) for i in range(0, words, 20))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: 40 plain ones, near copies of the first, noise, a benchmark item and a repeated line."""
    texts = {i: prose(i) for i in range(40)}
    item = prose(1000, 30).replace("\n", " ")
    texts[50] = texts[0] + " end"
    texts[51] = texts[0]
    texts[60] = prose(60) + "\n" + item + "\n" + prose(61)
    texts[70] = prose(70) + "\n" + texts[5].split("\n")[2]
    texts[80] = "".join(random.Random(9).choices("0123456789@#%^&", k=900))
    rows = [(i, t, "en", f"site{i % 3}", len(t), 0, 0) for i, t in texts.items()]
    path = work_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df) -> set[int]:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_languages(spark, docs, folder):
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {80}


def test_repeated_lines(spark, docs, folder):
    found = pipeline.drop_lines(spark, docs, folder)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert found.columns == docs.columns
    assert texts[70] == prose(70) and texts[5] == prose(5) and 51 not in texts


def test_similar_documents(spark, docs, folder):
    kept = pipeline.keep_one_of_similar(spark, docs, folder)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {50, 51}


def test_benchmark_copies(spark, docs, folder):
    kept = pipeline.drop_benchmark_copies(spark, docs, folder)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {60}


def test_source_mix(spark, docs, folder):
    mixed = pipeline.mix(spark, docs, folder)
    assert ids(mixed) == ids(docs)
    assert [r.mix_slot for r in mixed.collect()] == sorted(r.mix_slot for r in mixed.collect())


def test_run_and_run_again_on_the_result(spark, folder):
    first = pipeline.run(spark, folder)
    kept = ids(first)
    assert set(range(40)) <= kept and not kept & {51, 60, 80}
    again = work_dir(spark, "pipeline-again")
    first.write.parquet(f"{again}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{again}/benchmark.parquet")
    assert ids(pipeline.run(spark, again)) == kept
