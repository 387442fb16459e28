"""Changes of a table's column profile from one period to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.columns import col, stack_as_double
from tabscope.functions.quantiles import quantile_table
from tabscope.sources.tables import checkpoint_root


def period_changes(df: DataFrame, period: Column, columns: list[str], medians: list[str]) -> DataFrame:
    """Compare each period's column profile with that of the latest earlier period that has rows.

    One row per ``period`` and column: nulls in percent, distinct values, how many of these
    the earlier period lacks (``new_values``), and the median of the columns in ``medians``.
    Figures of the earlier period end in ``_before``. The first period has none.

    Values are counted once by period, column and value; everything but the medians comes
    from these counts, and each value meets its own former count only.
    """
    checkpoint_root(df.sparkSession)
    rows = df.withColumn("__period", period)
    # adding 0 turns -0.0 into 0.0, which is the same value
    same = lambda c: col(c) + 0 if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else col(c)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), same(c).cast("string").alias("value"))
                      for c in columns])
    counts = (rows.select("__period", F.explode(cells).alias("c")).groupBy("__period", "c.column_name", "c.value")
              .agg(F.count("*").alias("n")).checkpoint())
    periods = counts.select("__period").distinct()  # as many as there are periods, so one task may number them
    in_time = Window.orderBy("__period")
    periods = periods.select("__period", F.row_number().over(in_time).alias("no"), F.lag("__period").over(in_time).alias("previous"))
    numbered = counts.join(F.broadcast(periods), "__period")
    before = F.lag("no").over(Window.partitionBy("column_name", "value").orderBy("no"))
    is_new = F.col("value").isNotNull() & ~F.coalesce(before == F.col("no") - 1, F.lit(False))
    found = (numbered.withColumn("is_new", is_new).groupBy("no", "__period", "previous", "column_name")
                .agg((100.0 * F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("null_pct"),
                     F.count("value").alias("distinct_count"), F.count_if("is_new").alias("new_values")))
    middle = quantile_table(stack_as_double(rows, medians, keep=["__period"]), ["__period", "column_name"], "value", [0.5])
    middle = middle.select("__period", "column_name", F.col("quantiles")[0].alias("median"))
    found = found.join(middle, ["__period", "column_name"], "left").checkpoint()
    former = found.select((F.col("no") + 1).alias("no"), "column_name", F.col("null_pct").alias("null_pct_before"),
                             F.col("median").alias("median_before"))
    return (found.join(former, ["no", "column_name"], "left")
            .select(F.col("__period").alias("period"), "column_name", F.col("previous").alias("previous_period"), "null_pct",
                    "null_pct_before", "distinct_count", F.when(F.col("previous").isNotNull(), F.col("new_values")).alias("new_values"),
                    "median", "median_before"))
