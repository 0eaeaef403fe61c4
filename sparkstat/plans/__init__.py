"""Named jobs: each reads a folder of Parquet tables and returns one result DataFrame.

Every job takes ``(spark, data_dir)``; the SQL constants beside some jobs state the same
result for DuckDB over the same tables and are used by the test-suite as references.
"""
