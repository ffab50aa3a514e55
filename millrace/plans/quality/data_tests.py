"""Unique and not-null tests for every model, and the quality gate that enforces them between layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from millrace.errors import DataQualityError
from millrace.operators.frames import union_by_name
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE, CONVERSION_FUNNEL
from millrace.plans.layers.sessions import CHANNEL_VIEW, STAGED_SESSIONS
from millrace.plans.layers.spend import SPEND_VIEW


@dataclass(frozen=True)
class ColumnConstraints:
    """Not-null and unique constraints on a model's columns. Uniqueness ignores nulls."""

    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()


EXPECTATIONS = {
    STAGED_SESSIONS.name: ColumnConstraints(
        ("session_key", "session_date", "user_pseudo_id"), unique=("session_key",)
    ),
    SPEND_VIEW: ColumnConstraints(("spend_date", "channel")),
    CHANNEL_VIEW: ColumnConstraints(
        ("session_key", "channel_group"), unique=("session_key",)
    ),
    CHANNEL_PERFORMANCE.name: ColumnConstraints(
        ("channel_date_key", "activity_date", "channel_group"),
        unique=("channel_date_key",),
    ),
    CONVERSION_FUNNEL.name: ColumnConstraints(
        ("channel_date_key",), unique=("channel_date_key",)
    ),
}


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of a column with their `count`."""
    return df.filter(isnotnull(column)).groupBy(column).count().filter("count > 1")


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per test of the given models, with its count of null rows or duplicate values.

    All tests run as one query, so a failure does not skip other tests. Each not-null test is a separate
    filter, so it can be answered from Parquet footer statistics when a stored column has no nulls.
    """
    results = []
    for model, df in models.items():
        constraints = EXPECTATIONS[model]
        results += [
            _build_test_result(model, name, "not_null", df.filter(isnull(name)))
            for name in constraints.not_null
        ]
        results += [
            _build_test_result(model, name, "unique", find_duplicate_values(df, name))
            for name in constraints.unique
        ]
    return union_by_name(*results)


def enforce_quality_gate(models: Mapping[str, DataFrame]) -> None:
    """Test the given models and, if any test fails, raise `DataQualityError` listing every failure."""
    failed = sorted(
        result for result in run_data_tests(models).collect() if not result.passed
    )
    if failed:
        raise DataQualityError(
            [
                f"{row.model}.{row.column_name} {row.test} ({row.failures})"
                for row in failed
            ]
        )


def _build_test_result(
    model: str, column: str, test: str, violations: DataFrame
) -> DataFrame:
    return violations.selectExpr(
        f"'{model}' AS model",
        f"'{column}' AS column_name",
        f"'{test}' AS test",
        "count(*) AS failures",
        "count(*) = 0 AS passed",
    )
