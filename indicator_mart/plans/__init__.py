"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Queries never modify ``data_dir``. Any data they write goes to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains the DuckDB SQL equivalents of the
queries in the corresponding module.
"""
