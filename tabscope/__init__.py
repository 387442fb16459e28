"""tabscope: automated table analysis on Spark.

Profiles, data-quality scores, hypothesis tests, anomaly detectors, automatic
models, chart data, business metrics, guarded SQL, similarity search and
request-log screening, each written as Spark DataFrame operators so the work
runs on the cluster and only schema-sized summaries reach the driver.

Layout:

- ``tabscope.sources``    reading and writing tables (Parquet, CSV, Excel, JSON)
- ``tabscope.functions``  shared column expressions and numeric helpers
- ``tabscope.operators``  ``DataFrame -> DataFrame`` analysis operators
- ``tabscope.plans``      named jobs that bind stored tables to operators
- ``tabscope.streaming``  Structured Streaming versions of row-wise jobs
"""

__version__ = "0.1.0"
