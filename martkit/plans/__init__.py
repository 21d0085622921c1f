"""Batch jobs, with one module per subject area.

Functions that take a ``Warehouse`` are loads: they update stored tables and are the entry points
for a scheduler. Functions that take ``(spark, data_dir)`` are queries: they compute a result from
the raw tables, run any required loads in a scratch warehouse, and return a flat schema.

Each module has a companion ``<subject>_sql`` with DuckDB reference queries used by the tests.
"""
