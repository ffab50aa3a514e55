"""Helpers for building small test inputs and comparing results. All visitors, accounts and amounts are synthetic."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.layers.sessions import complete, build_sessions
from millrace.sources import exports
from millrace.sources.exports import Export
from millrace.specs import expand_terms

EXPORTS = (
    exports.WEB_SESSIONS,
    exports.RESTATED_SESSIONS,
    exports.AD_SPEND,
    exports.CAMPAIGN_SPEND,
    exports.CAMPAIGN_EXTRACTS,
    exports.CAMPAIGN_CSV_LINES,
    exports.EVENTS,
    exports.MARKETS,
    exports.MARKET_SALES,
    exports.MARKET_SPEND,
)

Rows = Sequence[Mapping[str, Any] | Sequence[Any]]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_hit(
    action: str | None = "0",
    time_ms: int | None = 0,
    path: str | None = "/",
    kind: str | None = "PAGE",
) -> dict:
    return {
        "time_ms": time_ms,
        "hit_type": kind,
        "page": {"page_path": path},
        "ecommerce_action": {"action_type": action},
    }


def make_visit(
    visitor: str | None = "1",
    visit_id: int | None = 1,
    at: str | datetime = "2017-01-02 12:00",
    group: str | None = "Direct",
    actions: str = "",
    usd: float | None = None,
    **overrides: Any,
) -> dict:
    """Build an on-time export row with one hit per character of `actions` and, if given, one purchase of `usd`."""
    start = parse_utc(at) if isinstance(at, str) else at
    return {
        "full_visitor_id": visitor,
        "visit_id": visit_id,
        "visit_start_time": int(start.timestamp()),
        "date_text": f"{start:%Y%m%d}",
        "shard_suffix": f"{start:%Y%m%d}",
        "channel_grouping": group,
        "totals": (
            None
            if usd is None
            else {"transactions": 1, "transaction_revenue": round(usd * 1e6)}
        ),
        "hits": [make_hit(action) for action in actions],
        **overrides,
    }


def make_arrow_table(export: Export, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(export.schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_export_df(spark: SparkSession, export: Export, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(export, rows))


def make_web_sessions_df(spark: SparkSession, *visits: dict) -> DataFrame:
    return make_export_df(spark, exports.WEB_SESSIONS, visits)


def complete_sessions(spark: SparkSession, *visits: dict) -> DataFrame:
    return complete(build_sessions(make_web_sessions_df(spark, *visits)))


def write_parquet_file(path: Path, export: Export, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(export, rows), path)


def write_exports(source_dir: Path, **tables: Rows) -> str:
    """Write every export to a source directory and return its path. Exports not in `tables` are written empty."""
    for export in EXPORTS:
        write_parquet_file(
            Path(export.path(str(source_dir))), export, tables.get(export.name, [])
        )
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the exports in `source_dir`, expanding any `$terms` placeholder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for export in EXPORTS:
        connection.sql(f"CREATE VIEW {export.name} AS FROM '{export.path(source_dir)}'")
    return connection.sql(expand_terms(sql)).to_arrow_table()


def run_reference_query(source_dir: str, query: str) -> pd.DataFrame:
    """Run a SELECT against the shared CTEs and return the result as a pandas DataFrame."""
    return run_sql(source_dir, f"WITH $terms {query}").to_pandas()


def find_plan_nodes(plan: str, node_type: str) -> list[str]:
    """Return the detail blocks for all nodes of the given type in a formatted query plan."""
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", block)
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only `columns`. Timestamps are in UTC."""
    return _sorted_rows(
        (df.select(*columns) if columns else df).toArrow(), floats_last=False
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order, with a float tolerance of 1e-9."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert_close(*(_sorted_rows(table, floats_last=True) for table in tables))


def assert_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, with a float tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _sorted_rows(table: pa.Table, floats_last: bool) -> list[tuple]:
    columns = [
        col.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(col.type) else col
        for col in table
    ]
    column_order = sorted(
        range(len(columns)),
        key=lambda i: floats_last and pa.types.is_floating(columns[i].type),
    )

    def sort_key(value: Any) -> tuple:
        return (
            ()
            if value is None
            else (round(value, 7) if isinstance(value, float) else value,)
        )

    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
