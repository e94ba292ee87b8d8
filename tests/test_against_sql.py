"""Check that each query with a DuckDB reference statement returns the same columns and rows as that statement."""

import importlib
import pkgutil

import pytest

from spokehouse import queries
from tests.support import assert_same_rows, run_sql


def _discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            functions = vars(
                importlib.import_module(module_info.name.removesuffix("_sql"))
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if (
                    isinstance(sql, str)
                    and not name.startswith(("_", "WITH_"))
                    and name.lower() in functions
                ):
                    yield pytest.param(functions[name.lower()], sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
