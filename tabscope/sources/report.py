"""Writing a finished analysis as report tables, one folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import col


def export_report(df: DataFrame, folder: str, kpis: dict[str, float | int | str], narrative: str,
                  statistics: DataFrame, sample_order: list[str], sample_rows: int = 100) -> DataFrame:
    """Write key figures, narrative, numeric statistics and an ordered sample.

    Each table goes to its own Parquet folder under ``folder``. Returns one
    row per written table: name, path and row count.
    """
    spark = df.sparkSession
    tables = {
        "kpis": spark.createDataFrame([(k, str(v)) for k, v in kpis.items()], "key string, value string"),
        "narrative": spark.createDataFrame([(i + 1, line) for i, line in enumerate(narrative.splitlines())],
                                           "line int, text string"),
        "statistics": statistics,
        "sample": df.orderBy(*[col(c).asc_nulls_first() for c in sample_order]).limit(sample_rows),
    }
    written = []
    for name, table in tables.items():
        path = os.path.join(folder, name)
        table.write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "table_name string, path string, rows bigint").select(
        "table_name", "path", F.col("rows"))
