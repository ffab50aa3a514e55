"""Data catalogs for the raw tables and models, with field descriptions and null counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType

from millrace.operators.frames import union_by_name
from millrace.plans.layers.raw import (
    RAW_SESSIONS,
    RAW_SPEND,
    REPORTED_SHARDS,
    load_sessions,
    load_spend,
    read_shards,
)
from millrace.plans.layers.sessions import to_staged, read_sessions
from millrace.plans.quality.data_tests import EXPECTATIONS
from millrace.plans.runs.meanings import FIELD_DESCRIPTIONS, TABLE_DESCRIPTIONS
from millrace.plans.runs.warehouse import Models, build_gold_models, build_silver_models
from millrace.sources.exports import AD_SPEND
from millrace.sources.schemas import iter_leaf_fields
from millrace.sources.scratch import materialise
from millrace.sources.store import Table, TableStore

SOURCE_CATALOG = Table("source_catalog")


def describe_fields(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table in a single scan, returning one row per leaf field. Array fields are counted per element."""
    fields = []
    for position, (path, data_type) in enumerate(iter_leaf_fields(df.schema), 1):
        if isinstance(df.schema[path.partition(".")[0]].dataType, ArrayType):
            total_sql, non_null_sql = (
                f"coalesce(sum(array_size({expr})), 0)"
                for expr in (path, f"array_compact({path})")
            )
        else:
            total_sql = "count(*)"
            non_null_sql = f"count({path})"
        profile_exprs = (
            f"{position}L AS position",
            f"'{path}' AS field_path",
            f"'{data_type.simpleString()}' AS data_type",
            f"{total_sql} AS value_count",
            f"{total_sql} - {non_null_sql} AS null_count",
        )
        fields.append(
            struct(
                *map(F.expr, profile_exprs),
                lit(FIELD_DESCRIPTIONS[path]).alias("description"),
            )
        )
    profile = df.agg(array(*fields).alias("fields")).select(
        lit(table_name).alias("table_name"), inline("fields")
    )
    return profile.withColumn("table_description", lit(TABLE_DESCRIPTIONS[table_name]))


def describe_sources(store: TableStore) -> DataFrame:
    """Profile the fields of the stored raw sessions and spend tables."""
    profiles = (
        describe_fields(table.name, store.read(table))
        for table in (RAW_SESSIONS, RAW_SPEND)
    )
    return union_by_name(*profiles).drop("position")


def describe_models(models: Models) -> DataFrame:
    """Return one row per model column, with the data tests that cover it."""
    return union_by_name(*(_describe_model(model, df) for model, df in models.items()))


def source_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every leaf field of the raw tables with its type, description and null count."""
    store = TableStore.temporary(spark)
    load_sessions(store, read_shards(spark, source_dir, REPORTED_SHARDS))
    load_spend(store, AD_SPEND.read_verified(spark, source_dir))
    store.publish(SOURCE_CATALOG, describe_sources(store))
    return store.read(SOURCE_CATALOG).drop("table_description")


def model_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every column of the silver and gold models with its type, tests, row and null counts, and description."""
    staged = materialise(to_staged(read_sessions(spark, source_dir)), "sessions")
    silver = build_silver_models(staged, AD_SPEND.read(spark, source_dir))
    return describe_models(silver | build_gold_models(silver, keys_are_unique=False))


def _describe_model(model: str, df: DataFrame) -> DataFrame:
    expectations = EXPECTATIONS[model]
    column = col("field_path")
    return describe_fields(model, df).select(
        col("table_name").alias("model"),
        "position",
        column.alias("column_name"),
        "data_type",
        column.isin(*expectations.unique).alias("tested_unique"),
        column.isin(*expectations.not_null).alias("tested_not_null"),
        col("value_count").alias("row_count"),
        "null_count",
        "description",
        col("table_description").alias("model_description"),
    )
