"""Check each predefined query that has an exact result against independent DuckDB reference SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_physical_plan


def discover_queries_with_sql():
    for package in ("plans", "jobs", "reports", "streaming"):
        queries = import_module(f"paytally.{package}.queries")
        statements = vars(import_module(f"paytally.{package}.sql"))
        for name, query in vars(queries).items():
            is_defined_in_module = (
                getattr(query, "__module__", None) == queries.__name__
            )
            if is_defined_in_module and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, query, statement):
    result_df = query(spark, folder)
    assert_matches_sql(result_df, folder, statement)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )
