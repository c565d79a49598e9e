"""Predefined queries over a folder of Parquet tables. Each takes `(spark, folder)`.

A query sets the table and parameters, then delegates to an operator or a job. Queries whose job
writes output get a new folder under `spark.checkpoint.dir` on every run. The `*_sql` modules
compute the same results in DuckDB SQL, as an independent reference for the tests.
"""
