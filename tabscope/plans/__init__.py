"""Named jobs: each reads stored tables from a folder and runs one analysis.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and reads the
Parquet tables ``<data_dir>/<table>.parquet``.
"""
