"""Predefined jobs and reports that run on a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. A ``*_SQL`` constant
next to a query holds the equivalent DuckDB SQL; the tests compare the two results.
"""
