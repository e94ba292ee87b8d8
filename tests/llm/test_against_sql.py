import pytest

from spokehouse.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", ["nearest_vectors", "near_duplicate_documents"])
def test_query_matches_reference_sql(spark, datasets, name):
    result_df = getattr(queries, name)(spark, datasets["sf0.01"])
    expected_columns, expected_rows = run_sql(
        datasets["sf0.01"], getattr(queries_sql, name.upper())
    )
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
