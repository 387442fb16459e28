"""Exact, linearly interpolated quantiles that stay distributed.

Spark's ``percentile`` aggregate is exact, but its final step keeps a map of
every distinct value of a group in one task. That is fine for a few hundred
thousand values and fatal for a billion. :func:`quantile_table` therefore uses
it only while every group holds at most ``direct_limit`` values. Larger groups
are ranked: equal values are counted first, the counts are cut into ranges, and
running sums inside the ranges and over their totals give each value's ranks.
A hot value is one row there, and no group passes through one task or the driver.

The interpolation is the usual one: for probability p over n sorted values
``h = p (n - 1)``, result ``v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h])``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import col, stack_as_double
from tabscope.sources.tables import checkpoint_root

DIRECT_LIMIT = 2_000_000


def quantile_table(values: DataFrame, group_cols: list[str], value_col: str,
                   probs: list[float], *, direct_limit: int = DIRECT_LIMIT,
                   largest: int | None = None) -> DataFrame:
    """Exact quantiles of ``value_col`` per group.

    ``values`` holds the group columns and a numeric value column; NULL values
    are ignored. Returns one row per group having a value, with the group
    columns, ``n`` (values used) and ``quantiles``, an array aligned with
    ``probs``. A null in a group column is a group of its own. ``largest``, when the caller already knows it, is the size of
    the biggest group and saves one counting pass.
    """
    if not group_cols:
        keyed = values.withColumn("__all", F.lit(0))
        out = quantile_table(keyed, ["__all"], value_col, probs,
                             direct_limit=direct_limit, largest=largest)
        return out.drop("__all")
    vals = values.select(*[col(g) for g in group_cols],
                         F.nanvl(col(value_col).cast("double"),
                                 F.lit(None).cast("double")).alias("__x"))
    vals = vals.where(F.col("__x").isNotNull())
    if largest is None:
        sizes = vals.groupBy(*[col(g) for g in group_cols]).agg(F.count("*").alias("n"))
        largest = sizes.agg(F.max("n")).first()[0]
    if largest is None or largest <= direct_limit:
        return vals.groupBy(*[col(g) for g in group_cols]).agg(
            F.count("*").alias("n"),
            F.percentile(F.col("__x"), F.array(*[F.lit(float(p)) for p in probs])).alias("quantiles"))
    return _ranked(vals, group_cols, probs)


def _ranked(vals: DataFrame, group_cols: list[str], probs: list[float]) -> DataFrame:
    """Quantiles read off the rank of each distinct value ``__x`` of a group."""
    spark = vals.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # as fields of a struct, null group values equal each other in joins
    group = F.struct(*[col(g).alias(g) for g in group_cols]).alias("__g")
    counts = vals.select(group, "__x").groupBy("__g", "__x").agg(F.count("*").alias("__c"))
    # range bounds are sampled anew each time, so the ranges are fixed before they are used twice
    ranged = (counts.repartitionByRange(parts, "__g", "__x")
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    whole = Window.partitionBy("__g")
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("__g", "__part").agg(F.sum("__c").alias("__t"))
              .select("__g", "__part", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__before"),
                      F.sum("__t").over(whole).alias("n")))
    inside = (Window.partitionBy("__g", "__part").orderBy("__x")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__below", F.coalesce(F.sum("__c").over(inside), F.lit(0)))
    ranks = (local.join(totals, ["__g", "__part"])
             .withColumn("__below", F.col("__below") + F.col("__before")))

    def at(rank):
        here = (F.col("__below") <= rank) & (rank < F.col("__below") + F.col("__c"))
        return F.max(F.when(here, F.col("__x")))

    last = F.col("n") - 1
    found = ranks.groupBy("__g", "n").agg(
        *[at(F.floor(p * last)).alias(f"__lo{i}") for i, p in enumerate(probs)],
        *[at(F.ceil(p * last)).alias(f"__hi{i}") for i, p in enumerate(probs)])

    def between(i, p):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        return F.when(lo == hi, lo).otherwise(lo + (p * last - F.floor(p * last)) * (hi - lo))

    return found.select("__g.*", "n", F.array(*[between(i, p) for i, p in enumerate(probs)]).alias("quantiles"))


def column_quantiles(df: DataFrame, names: list[str], probs: list[float], *,
                     counts: dict[str, int] | None = None, **kw) -> dict[str, list[float] | None]:
    """Exact quantiles of several numeric columns, keyed by column name.

    A column without non-null values maps to ``None``. While every column has
    at most ``direct_limit`` values this is one wide ``percentile`` aggregate
    (no reshaping of the rows); larger columns are ranked as in
    :func:`quantile_table`. ``counts`` (non-null values per
    column), when known, saves a counting pass.
    """
    if not names:
        return {}
    limit = kw.get("direct_limit", DIRECT_LIMIT)
    if counts is None:
        row = df.agg(*[F.count(_num(n)).alias(f"c{i}") for i, n in enumerate(names)]).first()
        counts = {n: row[f"c{i}"] for i, n in enumerate(names)}
    if max(counts.values(), default=0) <= limit:
        arr = F.array(*[F.lit(float(p)) for p in probs])
        row = df.agg(*[F.percentile(_num(n), arr).alias(f"q{i}") for i, n in enumerate(names)]).first()
        return {n: (list(row[f"q{i}"]) if counts.get(n) else None) for i, n in enumerate(names)}
    long = stack_as_double(df, names)
    got = {r["column_name"]: list(r["quantiles"])
           for r in quantile_table(long, ["column_name"], "value", probs,
                                   largest=max(counts.values()), **kw).collect()}
    return {n: got.get(n) for n in names}


def _num(name: str):
    return F.nanvl(col(name).cast("double"), F.lit(None).cast("double"))


def median_of(df: DataFrame, name: str, **kw) -> float | None:
    """Exact interpolated median of one column, or None without values."""
    got = column_quantiles(df, [name], [0.5], **kw)[name]
    return None if got is None else got[0]


__all__ = ["quantile_table", "column_quantiles", "median_of"]
