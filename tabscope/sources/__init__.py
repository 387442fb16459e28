"""Table sources and sinks: Parquet tables, CSV, Excel workbooks, JSON glossaries."""
