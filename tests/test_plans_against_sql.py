"""Test that each plan with a DuckDB reference query returns the same columns and rows as that query."""

from cardwarden.plans.catalog import PLANS, sql_statement
from tests.support.results import assert_same_rows, parametrize_plans, run_sql


@parametrize_plans(*filter(sql_statement, PLANS))
def test_plan_matches_reference_sql(plan, data_dir, result):
    expected = run_sql(data_dir, sql_statement(plan))
    assert expected, "an empty result would prove nothing"
    assert result.column_names == list(expected[0])
    assert_same_rows(result, expected)
