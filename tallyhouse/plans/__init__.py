"""Reports and jobs, grouped by domain.

A report takes ``(spark, data_dir)``, reads Parquet tables from that directory and returns a
DataFrame. A job takes source and output paths and writes tables. Each domain's ``sql`` module
defines equivalent DuckDB queries, which the tests use as a reference for the reports.
"""
