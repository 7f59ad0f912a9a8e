"""Every query with a reference SQL statement matches the result of running that SQL in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

import lendloom.queries
from tests.support import assert_same_table, run_sql


def _discover_sql_queries():
    for module_info in pkgutil.iter_modules(
        lendloom.queries.__path__, "lendloom.queries."
    ):
        if module_info.name.endswith("_sql"):
            sql_statements = vars(importlib.import_module(module_info.name))
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if (
                    query.__module__ == query_module.__name__
                    and name.upper() in sql_statements
                ):
                    yield pytest.param(query, sql_statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, rough_folder, query, sql):
    assert_same_table(query(spark, rough_folder), run_sql(rough_folder, sql))
