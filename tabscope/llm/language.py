"""Language identification from a text and from what its origin suggests.

Bayes' rule fuses four kinds of evidence: the text itself, the language its markup
declares, the last label of its address, and what else the same host and site publish.
The text's likelihood comes from byte trigrams, fitted on a bounded sample of the rows that
declare each language. The other tables are counted over all rows with the language that the
text alone suggests, by one grouped aggregation. Host counts are smoothed towards those
of the site, and these towards all rows, so that small hosts lean on what is known above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.llm.tokens import slices, text_bytes
from tabscope.session import ship_package
from tabscope.sources.tables import work_dir

FIT_ROWS = 5_000
UNKNOWN = "und"
_BUCKETS = 1 << 14
_SMOOTHING = 5.0
_TEXT_WEIGHT = 0.3  # neighbouring trigrams overlap, so they count for less than independent evidence
_UPPER = np.arange(256, dtype=np.int32)
_UPPER[65:91] += 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    low = _UPPER[data]
    return (low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * 40503 % 65521 & (_BUCKETS - 1) if len(data) > 2 else np.zeros(0, np.int32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for k, language in enumerate(batch["declared"]):
            seen = np.bincount(_trigrams(data[offsets[k]:offsets[k + 1]]), minlength=_BUCKETS)
            total[language.as_py()] = total.get(language.as_py(), 0) + seen
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tolist() for x in total.values()], pa.list_(pa.int64()))],
                                     names=["language", "seen"])


def _scores(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            out = np.zeros((len(batch), len(model)))
            for i, j in slices(offsets):
                found = _trigrams(data[offsets[i]:offsets[j]])
                # a trigram belongs to the text in which it begins; those across a border add nothing
                first, last = offsets[i:j] - offsets[i], np.maximum(offsets[i:j], offsets[i + 1:j + 1] - 2) - offsets[i]
                for k, row in enumerate(model):
                    sums = np.append(0, np.cumsum(row[found]))
                    out[i:j, k] = sums[np.minimum(last, len(found))] - sums[np.minimum(first, len(found))]
            flat = pa.array((out * _TEXT_WEIGHT).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(model), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch["row"], lists], names=["row", "scores"])
    return run


def fit_texts(docs: DataFrame, text: Column, declared: Column, fit_rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of each trigram bucket, for each language and for no language.

    A language with fewer than ``fit_rows`` rows is fitted on all of them. The text with the
    smallest hash is always in the sample, so each language has one at least.
    """
    labelled = (docs.select(text.alias("text"), declared.alias("declared")).where("declared is not null and octet_length(text) > 2")
                .withColumn("hash", F.xxhash64("text")))
    found = labelled.groupBy("declared").agg(F.count("*").alias("n"), F.min("hash").alias("least")).orderBy("declared").collect()
    languages = [r["declared"] for r in found]
    if not languages:
        return [], np.zeros((1, _BUCKETS))
    place = F.array_position(F.lit(languages), F.col("declared")).cast("int") - 1
    share = F.get(F.lit([max(1, r["n"] // fit_rows) for r in found]), place)
    sample = labelled.where((F.pmod("hash", share) == 0) | (F.col("hash") == F.get(F.lit([r["least"] for r in found]), place)))
    seen = np.zeros((len(languages), _BUCKETS))
    counts = (sample.select("text", "declared").mapInArrow(_counted, "language string, seen array<bigint>")
              .select("language", F.posexplode("seen").alias("bucket", "n")).where("n > 0").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
              .select((F.array_position(F.lit(languages), F.col("language")) - 1).alias("place"), "bucket", "n").toArrow())
    seen[counts["place"].to_numpy(), counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    known = np.log((seen + 0.1) / (seen + 0.1).sum(axis=1, keepdims=True))
    return languages, np.vstack([known, np.full((1, _BUCKETS), -np.log(_BUCKETS))])


def _best(scores: Column) -> Column:
    """The place of the highest score."""
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _host(url: Column) -> Column:
    bare = F.regexp_replace(url, r"^[^/?#]*://", "")
    return F.nullif(F.lower(F.regexp_extract(bare, r"^([^/?#:]*)", 1)), F.lit(""))


def declared_language(html: Column) -> Column:
    """The language that a page's ``html`` element declares, or null."""
    return F.nullif(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit(""))


def identify_languages(docs: DataFrame, text: Column | None = None, declared: Column | None = None,
                       url: Column | None = None, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add ``language`` and ``language_probability`` to each row of ``docs``.

    ``declared`` is a language code such as ``en`` or ``en-GB``; ``url`` an address or a
    host. Either may be null for some or all rows and then says nothing. Known languages
    are all that are declared with a text. ``language`` is ``und`` if the text is null, has no
    three bytes, or fits none of the languages better than random bytes.

    All rows and columns come back, repeated rows too; columns of the new names are
    replaced. ``fit_rows`` is about how many rows of each declared language the
    trigrams are fitted on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = (F.col("text") if text is None else text).cast("string")
    code = F.lower(F.regexp_extract((F.col("lang") if declared is None else declared).cast("string"), "^([A-Za-z]+)", 1))
    code = F.nullif(code, F.lit(""))
    host = _host((F.col("source") if url is None else url).cast("string"))
    languages, model = fit_texts(docs, text, code, fit_rows)
    kept = [c for c in docs.columns if c not in ("language", "language_probability")]
    if not languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("language_probability"))
    origin = docs.select(F.struct(F.struct(*kept).alias("own"), code.alias("declared"), host.alias("host"),
                                  F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("site"),
                                  F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix")).alias("row"), text.alias("text"))
    row_type = origin.schema["row"].dataType.simpleString()
    scored = origin.mapInArrow(_scores(model), f"row {row_type}, scores array<double>").select("row.*", "scores")

    # one narrow pass gives every table of counts
    slim = docs.select(F.struct(code.alias("declared"), host.alias("host")).alias("row"), text.alias("text"))
    path = work_dir(spark, "language-counts")
    (slim.mapInArrow(_scores(model), "row struct<declared string, host string>, scores array<double>")
     .select("row.*", _best(F.col("scores")).alias("label")).where(F.col("label") < len(languages)).groupBy("declared", "host", "label").agg(F.count("*").alias("n"))
     .withColumn("site", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
     .write.parquet(path))
    counts = spark.read.parquet(path)
    places = F.lit(list(range(len(languages))))
    base = np.ones(len(languages))
    for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect():
        base[r["label"]] += r["n"]
    base /= base.sum()

    def table(level: str) -> DataFrame:
        """For each value of a column, its counts by language as an array, and their sum."""
        path = work_dir(spark, f"language-{level}")
        (counts.where(f"{level} <> ''").groupBy(level, "label").agg(F.sum("n").cast("double").alias("n"))
         .groupBy(level).agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_label"), F.sum("n").alias(f"{level}_total"))
         .select(level, f"{level}_total", F.transform(places, lambda k: F.coalesce(F.col("by_label")[k], F.lit(0.0))).alias(f"{level}_counts"))
         .write.parquet(path))
        return spark.read.parquet(path)

    joined = reduce(lambda df, level: df.join(table(level), level, "left"), ("declared", "suffix", "site", "host"), scored)
    of = lambda level, k: F.coalesce(F.get(f"{level}_counts", k), F.lit(0.0))
    total = lambda level: F.coalesce(f"{level}_total", F.lit(0.0))

    def evidence(k: Column) -> Column:
        """The log probability of language k before the text is read."""
        usual = F.get(F.lit(base.tolist()), k)
        above = (of("site", k) + _SMOOTHING * usual) / (total("site") + _SMOOTHING)
        prior = F.log((of("host", k) + _SMOOTHING * above) / (total("host") + _SMOOTHING))
        # how much more often the declared language or suffix comes with this language than with all
        for level in ("declared", "suffix"):
            prior += F.log((of(level, k) + _SMOOTHING * usual) / (total(level) + _SMOOTHING) / usual)
        return prior

    unknown = F.get("scores", F.lit(len(languages))) + float(np.log(0.01))
    fused = F.concat(F.transform(places, lambda k: F.get("scores", k) + evidence(k)), F.array(unknown))
    top = F.array_max("fused")
    silent = F.get("scores", F.lit(len(languages))) == 0
    return (joined.withColumn("fused", fused)
            .select("own.*", F.when(silent, UNKNOWN).otherwise(F.get(F.lit([*languages, UNKNOWN]), _best(F.col("fused")))).alias("language"),
                    F.when(silent, 0.0).otherwise(1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("language_probability")))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of each document, from its text, declared language and source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs).select("doc_id", F.col("lang").alias("declared"), "source", "language", "language_probability")
