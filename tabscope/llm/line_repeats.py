"""Removal of lines that repeat an earlier line, exactly or but for one character.

Two lines one edit apart (a character inserted, deleted or replaced) become equal once
the right character is deleted from one or both. Deleting every character of every line
would square the work, so a line is first cut into a few pieces of nearly equal length:
the edit lies in one of them, and the rest of the line, its context, is the same in both
lines. Pieces of lines that share a context with a different line are cut and compared once
more. For what remains, a few characters of each line, all deletions are made and joined
by their hashes. The edit distance then verifies each pair.

Everything here runs as DataFrame expressions. Exact copies are folded before lines are
compared, each group of equal keys is reduced to its earliest line instead of pairs, and
texts are shuffled by their row's key only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.sources.tables import checkpoint_root

MIN_CHARS = 20
_PIECES = 2
_ROOT = 16


def _few(size: Column) -> Column:
    """How many pieces a line has: two, or more if it has over 1,000 characters."""
    return F.greatest(F.lit(_PIECES), F.ceil(F.sqrt(size) / _ROOT)).cast("int")


def _many(size: Column) -> Column:
    """How many pieces a piece has: about as many as each then has characters."""
    return F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("int")


def _contexts(parts: DataFrame, pieces: Callable[[Column], Column]) -> DataFrame:
    """Cut each ``part`` into pieces, one row for each, and hash the rest of it into ``context``.

    ``size`` is the length of the shorter part of a pair. What was known as the context of
    the part enters the new one.
    """
    size, piece = F.col("size"), F.col("piece")
    step = F.ceil(size / pieces(size)).cast("int")
    each = (parts.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces(size) - 1)))
            .withColumns({"low": F.least(piece * step, size), "after": F.greatest(size - (piece + 1) * step, F.lit(0))})
            .withColumn("high", F.col("length") - F.col("after")))
    return each.withColumns({
        "context": F.xxhash64("context", "size", "piece", F.substring("part", F.lit(1), F.col("low")), F.substring("part", F.col("high") + 1, F.col("after"))),
        "size": F.greatest(size - F.col("after") - F.col("low"), F.lit(0))}).drop("piece", "after")


def _shared(contexts: DataFrame) -> DataFrame:
    """The contexts that different lines have."""
    return contexts.groupBy("context").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a <> b").select("context")


def _near_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The hashes (``name``, ``check``) of lines whose first place comes after one of a line one edit away."""
    length = F.char_length("line")
    whole = (lines.select("*", F.lit(0).alias("context"), length.alias("length"), F.col("line").alias("part")).drop("line")
             .withColumn("size", F.explode(F.array("length", F.col("length") - 1))))
    wide = _contexts(whole, _few).drop("part", "length")
    wanted = (wide.join(_shared(wide), "context").groupBy("context", "name", "check", "size", "low", "high")
              .agg(F.min(F.struct("doc", "key", "pos")).alias("line"))
              .groupBy("line.key").agg(F.collect_list(F.struct("line", "context", "name", "check", "size", "low", "high")).alias("wanted")))
    cut = F.substring(F.get("lines", F.col("w.line.pos")), F.col("w.low") + 1, F.col("w.high") - F.col("w.low"))
    pieces = (texts.join(wanted, "key").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
              .select("w.line", "w.context", "w.name", "w.check", "w.size", (F.col("w.high") - F.col("w.low")).alias("length"), cut.alias("part")).checkpoint())
    # the same once more within the pieces leaves a few characters of lines that are all but equal
    small = _contexts(pieces, _many)
    small = (small.join(_shared(small), "context")
             .select("line", "context", "name", "check", (F.col("high") - F.col("low") > F.col("size")).alias("longer"),
                     F.substring("part", F.col("low") + 1, F.col("high") - F.col("low")).alias("part")).checkpoint())

    # role 0: a deletion that meets lines of equal length, which must delete the same place;
    # role 1: the whole part of the shorter line; role 2: a deletion of the longer line
    size, at = F.char_length("part"), F.col("at")
    left = F.concat(F.substring("part", F.lit(1), at - 1), F.substring("part", at + 1, size))
    made = (small.withColumn("at", F.explode(F.sequence(F.when(F.col("longer"), 1).otherwise(0), size)))
            .select("line", "context", F.when(at == 0, 1).when(F.col("longer"), 2).otherwise(0).alias("role"),
                    F.xxhash64(F.when(at == 0, F.col("part")).otherwise(left), F.when(F.col("longer"), 0).otherwise(at)).alias("key")))
    first = lambda role: F.min(F.when(F.col("role") == role, F.col("line")))
    groups = made.groupBy("context", "key").agg(first(0).alias("equal"), first(1).alias("whole"), first(2).alias("longer"), F.count("*").alias("n")).where("n > 1")
    mate = F.when(F.col("role") == 0, F.col("equal")).when(F.col("role") == 1, F.col("longer")).otherwise(F.col("whole"))
    pairs = made.join(groups, ["context", "key"]).select("line", "context", mate.alias("mate")).where("mate < line").distinct()
    other = small.select(F.col("line").alias("mate"), "context", F.col("part").alias("other"))
    return (pairs.join(small.drop("longer"), ["line", "context"]).join(other, ["mate", "context"])
            .where(F.levenshtein("part", "other", 1) >= 0).select("name", "check").distinct())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one.

    A line goes if an equal line, or one that is one edit away, stands in a document with
    a smaller id or earlier in the same one; all lines are judged on the input. Lines end
    with a line feed. Those of fewer than ``min_chars`` characters always stay, as short
    lines recur by chance.

    Returns all rows and columns, with ``text_col`` changed and two more columns:
    ``n_lines`` before, and ``n_removed``. A null text stays null and has no lines. A null id
    counts as larger than all others. Rows with equal id and text count as one document.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"))
    doc, text = F.col("row").getField(id_col).cast("long"), F.col("row").getField(text_col).cast("string")
    own = [F.coalesce(doc, F.lit((1 << 63) - 1)).alias("doc"), text.alias("text"), F.xxhash64(doc, text).alias("key")]
    texts = rows.select(*own)
    lines = (texts.select("doc", "key", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.char_length("line") >= min_chars)
             .withColumns({"name": F.xxhash64("line"), "check": F.hash("line")}))
    places = lines.select("name", "check", F.struct("doc", "key", "pos").alias("place"))
    again = places.groupBy("name", "check").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = _near_lines(texts, lines).withColumn("near", F.lit(True))
    bad = again.join(near, ["name", "check"], "full")
    gone = (places.join(bad, ["name", "check"]).where(F.col("near") | (F.col("place") != F.col("first")))
            .groupBy("place.key").agg(F.collect_set("place.pos").alias("gone")))
    split = F.split("text", "\n")

    def without(found: Column) -> Column:
        """The lines of a split text that stay; as a parameter, the text is split once."""
        left = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: F.get(found, i)), "\n")

    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.get(F.transform(F.array(split), without), F.lit(0)))
    rest = [c for c in docs.columns if c not in (id_col, text_col)]
    out = rows.select(*own, doc.alias("id"), *(F.col("row").getField(c).alias(f"column_{c}") for c in rest)).join(gone, "key", "left")
    back = {id_col: F.col("id"), text_col: kept} | {c: F.col(f"column_{c}") for c in rest}
    return out.select(*(back[c].alias(c) for c in docs.columns),
                      F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
                      F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def repeated_lines_removed(spark, data_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line but for one character."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
