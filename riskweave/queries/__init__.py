"""Predefined queries. Each takes a SparkSession and a folder of tables and returns a DataFrame.

Queries that write files put them in a new folder under `spark.checkpoint.dir`, unless they are
given an output folder. Each `*_sql` module holds the DuckDB reference SQL that the tests use to
verify the corresponding query module.
"""
