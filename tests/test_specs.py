"""Tests comparing each query with its SQL specification, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from millrace.catalog import QUERIES
from millrace.specs import get_query_spec
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if get_query_spec(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_sample_exports(spark, medium_dir, name):
    assert_same_rows(
        QUERIES[name](spark, medium_dir),
        run_sql(medium_dir, get_query_spec(QUERIES[name])),
    )


@pytest.mark.usefixtures("as_if_large", "far_from_utc")
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_dirty_exports(spark, rough_dir, name):
    assert_same_rows(
        QUERIES[name](spark, rough_dir),
        run_sql(rough_dir, get_query_spec(QUERIES[name])),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_exports(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SPECS:
        assert_same_rows(result_df, run_sql(empty_dir, get_query_spec(QUERIES[name])))
    else:
        assert result_df.count() == {
            "raw_load_scan_budget": 2,
            "model_catalog": 53,
            "source_catalog": 27,
        }.get(name, 0)
