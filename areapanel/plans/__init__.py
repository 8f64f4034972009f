"""Queries over a folder of input tables, each ``f(spark, folder) -> DataFrame``, and the stage jobs.

Each plan module keeps beside its queries the SQL that restates their results,
which the tests run in DuckDB as an independent check.
"""
