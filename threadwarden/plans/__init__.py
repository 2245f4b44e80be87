"""Predefined queries over a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The directory holds the tables of
:data:`threadwarden.schemas.TABLES` as ``<name>.parquet``. Intermediate output is written to a new
directory under ``spark.checkpoint.dir``; to control the output paths, use the jobs directly.

Each ``*_sql`` module reimplements its sibling's queries in DuckDB SQL as an independent check.
"""
