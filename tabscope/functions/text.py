"""Text expressions shared by search, screening and grading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# maximal runs of Unicode letters or digits
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text column (empty array for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def count_matches(text: Column, pattern: str) -> Column:
    """Number of non-overlapping matches of a Java regex, 0 for NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("int")
