"""Spark SQL expression builders.

These take and return SQL strings, so a feature recipe is plain data that needs no SparkSession,
and a projection of hundreds of columns is sent to the JVM in one `selectExpr` call. Wrap a result
in `pyspark.sql.functions.expr` to use it as a `Column`.
"""
