"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

from holdfast import queries
from tests.comparing import assert_matches_sql

QUERY_MODULES = [
    importlib.import_module(f"holdfast.queries.{info.name}")
    for info in pkgutil.iter_modules(queries.__path__)
]
QUERY_SQL_PAIRS = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_sql_on_edge_case_tables(
    spark, sliced, awkward_tables, query, statement
):
    assert_matches_sql(query(spark, awkward_tables), statement, awkward_tables)


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_sql_on_generated_tables(spark, small_tables, query, statement):
    assert_matches_sql(query(spark, small_tables), statement, small_tables)
