"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write tables accept output paths as keyword arguments, defaulting to a new directory
under ``spark.checkpoint.dir``. Each job module has a companion ``*_sql`` module that defines the
expected output in plain DuckDB SQL. These reference queries are run only by the tests.
"""
