"""Making the package importable inside Python workers.

Operators that run pandas code on executors (``applyInPandas``,
``mapInPandas``) pickle functions that import ``tabscope``. Before the first
such call the package is zipped into the job's work folder and registered
with ``SparkContext.addPyFile``, which ships it to every executor, including
executors that join or restart later.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from tabscope.sources.tables import work_dir

_SHIPPED_KEY = "tabscope.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per Spark application."""
    conf = spark.sparkContext.getConf()
    if spark.conf.get(_SHIPPED_KEY, None) or conf.get(_SHIPPED_KEY, None):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target_dir = work_dir(spark, "pyfiles")
    if "://" in target_dir:
        # addPyFile reads a file on the driver and serves it to executors
        target_dir = tempfile.mkdtemp(prefix="tabscope-pyfiles-")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "tabscope.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("tabscope", os.path.relpath(path, root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)
