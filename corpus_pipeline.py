"""Preparing a document table for training: from raw documents to a mixed, clean corpus.

Each stage takes (spark, docs, data folder) and returns a DataFrame. ``run`` writes what a
stage returns as Parquet and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.edit_windows import without_items
from tabscope.llm.language import UNKNOWN, identify_languages
from tabscope.llm.line_repeats import drop_repeated_lines
from tabscope.llm.ngram_join import similar_groups
from tabscope.llm.source_mix import mix_sources, tempered_weights
from tabscope.sources.tables import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text fits no language."""
    return identify_languages(docs).where(F.col("language") != UNKNOWN).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that have nothing else."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("others"))  # so that no name can clash
    found = drop_repeated_lines(packed).where("n_removed = 0 or trim(text) <> ''").select("doc_id", "text", "others.*")
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    first = similar_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited or not."""
    return without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that holds each source's target weight throughout."""
    docs = docs.drop("mix_slot", "mix_row")  # a former order
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("mix_slot", "mix_row")
