"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns its result.

Batch jobs write their tables and models to ``storage.output_path`` and overwrite them on rerun. Tables written by
stream replays are temporary. Where a result can be expressed in SQL, the job's companion ``*_sql`` module provides
a DuckDB reference query that the tests validate the job against.
"""
