"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Queries that write data do so in a new folder under `spark.checkpoint.dir`. The `*_sql` modules
define the same results in DuckDB SQL, as an independent reference implementation for the tests.
"""
