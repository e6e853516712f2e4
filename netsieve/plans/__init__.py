"""Batch jobs that connect sources, operators and result tables.

A job is a function ``job(spark, source)`` that returns a DataFrame. ``source`` is the fleet's table
directory, or an ``Locations`` that also specifies raw input directories. Jobs that write
results also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``NAME_sql`` module provides DuckDB SQL reference implementations of jobs in ``NAME`` for tests.
"""
