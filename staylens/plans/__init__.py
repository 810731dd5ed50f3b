"""Batch jobs and reports built from the operators.

Functions that take ``(spark, data_dir)`` read the :mod:`staylens.schema` tables from ``data_dir``.
The matching ``*_sql`` modules define equivalent DuckDB queries, used as references in the tests.
"""
