"""Verify that each query with a SQL definition returns the same rows as that SQL on edge-case data."""

import importlib
import inspect
import pkgutil

import pytest

from holdfast import queries
from holdfast.operators.parallel import background
from holdfast.sources.workspace import checkpoint
from tests.support import assert_matches_sql


def _discover_sql_definitions():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            sql_module = importlib.import_module(module.name)
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if not name.startswith("_") and hasattr(sql_module, name.upper()):
                    yield query, getattr(sql_module, name.upper())


SQL = dict(_discover_sql_definitions())


@pytest.fixture(scope="module")
def started(spark, awkward_dir, many_partitions):
    """Submit all queries concurrently, since each spends most of its time waiting on many small Spark jobs."""
    with background(spark) as submit:
        yield {
            query: submit(lambda query=query: checkpoint(query(spark, awkward_dir)))
            for query in SQL
        }


@pytest.mark.parametrize("query", SQL)
def test_query_matches_its_sql(started, awkward_dir, query):
    assert_matches_sql(started[query].result(), SQL[query], awkward_dir)
