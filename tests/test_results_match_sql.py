"""Check each query's result against its reference SQL, where one is defined."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.helpers import assert_same_rows, run_sql
from threadwarden.plans.catalog import all_queries


def queries_with_reference_sql():
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(sql, id=name, marks=pytest.mark.query(name))


@pytest.mark.parametrize("sql", list(queries_with_reference_sql()))
def test_result_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
