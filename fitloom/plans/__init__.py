"""Predefined queries over a data directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to shared scratch space; call the job directly to keep the files. Where a query can be
expressed in SQL, the matching ``_sql`` module provides a reference implementation for the tests.
"""
