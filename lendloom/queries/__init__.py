"""Predefined queries over a folder of input tables: ``query(spark, folder) -> DataFrame``.

Queries that run a job write its outputs to a scratch folder that lasts as long as the application.
Use ``lendloom.plans`` or the CLI to persist them. Each ``*_sql`` module holds the DuckDB reference
SQL for the corresponding query module, which the tests use to verify the Spark results.
"""
