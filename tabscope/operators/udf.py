"""Running a caller's trusted pandas code on the data, per batch or per group.

The function receives pandas DataFrames on the executors (Arrow batches) and
must return DataFrames matching ``schema``. Per-batch mode (``mapInPandas``)
scales with the data. Per-group mode (``applyInPandas``) hands each group to
one call, so it suits keys whose groups are known to be small; for hot keys,
aggregate with DataFrame operators first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tabscope.functions.columns import col
from tabscope.session import ship_package


def apply_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema,
                 by: list[str] | None = None) -> DataFrame:
    """Apply ``fn`` to each Arrow batch (``by`` unset) or to each group of ``by``."""
    ship_package(df.sparkSession)
    if by:
        return df.groupBy(*[col(b) for b in by]).applyInPandas(fn, schema)

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema)
