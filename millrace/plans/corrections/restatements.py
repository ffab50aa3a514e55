"""Restated (re-exported) shards. Each overwrites all rows with the same suffix, or is appended if the suffix is new.

A visit can span several shards, so a restatement can change sessions on dates outside the restated shard.
Raw rows therefore carry a `revision`, and the higher revision breaks ties when a visit is deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, md5, struct, when

from millrace.operators.dedupe import join_null_safe
from millrace.operators.frames import union_by_name
from millrace.operators.keysets import KeySet
from millrace.operators.upsert import delete_and_insert_rows
from millrace.plans.layers.facts import (
    CHANNEL_PERFORMANCE,
    no_key_collision_condition,
    build_performance_fact,
    refresh_performance,
)
from millrace.plans.layers.raw import RAW_SPEND, is_clustered_by_shard, raw_rows
from millrace.plans.layers.sessions import (
    STAGED_SESSIONS,
    VISIT_KEYS,
    to_staged,
    flatten,
    from_staged,
    with_channel,
    with_keys,
    write_staged,
)
from millrace.plans.layers.spend import build_spend_view
from millrace.sources.exports import AD_SPEND, RESTATED_SESSIONS, WEB_SESSIONS
from millrace.sources.scratch import materialise
from millrace.sources.store import (
    Table,
    TableStore,
    in_partitions,
    collect_partition_values,
    without_large_sorts,
)

# Raw rows partitioned by shard, so that each shard can be overwritten independently.
RAW_SHARDS = Table("raw_shards", partition_by="shard")

# Columns compared by the impact report, mapped to the suffixes of its `old_` and `new_` columns.
_REPORTED_COLUMN_ALIASES = {
    "session_date": "date",
    "channel_group": "group",
    "purchase_count": "purchases",
    "session_revenue_usd": "revenue_usd",
}


def diff_sessions(
    raw: DataFrame, restated: DataFrame, shard_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the visits whose session changes when `restated` replaces the rows of `raw` that match on `shard_col`.

    The `before` and `after` structs contain `compare_cols`, and are null where there is no session.

    Unchanged shards are first scanned for ids, start times and revisions only, to find the few affected visits whose
    session comes from them. `compare_cols` are then read only where such a row becomes or stops being the session.
    """
    is_replaced = in_partitions(
        shard_col, collect_partition_values(restated, shard_col)
    )

    def flatten_and_tag(
        export: DataFrame, is_before: bool, is_after: bool
    ) -> DataFrame:
        unchanged_shard = (
            col(shard_col) if is_before and is_after else lit(None).cast("string")
        )
        state_flags = lit(is_before).alias("is_before"), lit(is_after).alias("is_after")
        return with_channel(
            flatten(export, "revision", unchanged_shard.alias("stays_in"), *state_flags)
        )

    delta_rows = union_by_name(
        flatten_and_tag(raw.filter(is_replaced), True, False),
        flatten_and_tag(restated, False, True),
    )
    unchanged_rows = KeySet(delta_rows, VISIT_KEYS).within_range(
        flatten_and_tag(raw.filter(~is_replaced), True, True)
    )
    affected_visits = _select_before_and_after(
        union_by_name(delta_rows, unchanged_rows), col("stays_in")
    )
    affected_visits = materialise(
        affected_visits.filter("is_touched AND coalesce(before, after) IS NOT NULL"),
        "contested",
    )

    lookup_keys = KeySet(
        affected_visits.filter("before IS NULL OR after IS NULL"),
        VISIT_KEYS,
        "coalesce(before, after)",
    )
    lookup_rows = lookup_keys.keep_in(
        unchanged_rows.filter(in_partitions("stays_in", lookup_keys.partitions))
    )
    changes = _select_before_and_after(
        union_by_name(delta_rows, lookup_rows), struct(*compare_cols)
    ).filter("before IS DISTINCT FROM after")
    unchanged_keys = affected_visits.filter("before = after").select(*VISIT_KEYS)
    return join_null_safe(
        changes.drop("is_touched"), unchanged_keys, VISIT_KEYS, "left_anti"
    )


def compute_restatement_impact(export: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the sessions that a restatement adds, removes, or changes in date, channel group, purchases or revenue."""
    changes = diff_sessions(
        export.withColumn("revision", lit(0)),
        restated.withColumn("revision", lit(1)),
        "shard_suffix",
        [*_REPORTED_COLUMN_ALIASES],
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    diff_cols = (
        col(f"{state}.{column}").alias(f"{prefix}_{alias}")
        for column, alias in _REPORTED_COLUMN_ALIASES.items()
        for state, prefix in (("before", "old"), ("after", "new"))
    )
    return changes.select(*VISIT_KEYS, change_type.alias("change"), *diff_cols)


def build_restatable_tables(
    store: TableStore, export: DataFrame, spend: DataFrame
) -> None:
    """Build raw shards, raw spend, staged sessions and the channel fact, ready for `apply_restatement`."""
    shards = _to_raw_shards(export, revision=0)
    if is_clustered_by_shard(export):
        with without_large_sorts(export):
            store.replace(RAW_SHARDS, shards, rebalance=False)
    else:
        store.replace(RAW_SHARDS, shards)
    store.replace(RAW_SPEND, spend)
    write_staged(store, export)
    sessions = from_staged(store.read(STAGED_SESSIONS))
    store.replace(
        CHANNEL_PERFORMANCE,
        build_performance_fact(
            sessions, build_spend_view(spend), no_key_collision_condition(sessions)
        ),
    )
    store.commit(revision=0)


def apply_restatement(store: TableStore, restated: DataFrame) -> None:
    """Overwrite the restated shards and update the affected session and fact partitions in a single commit."""
    revision = store.notes["revision"] + 1
    restated_shards = _to_raw_shards(restated, revision)
    compare_cols = flatten(restated).drop(*VISIT_KEYS).columns
    changes = materialise(
        diff_sessions(store.read(RAW_SHARDS), restated_shards, "shard", compare_cols),
        "changes",
    )
    store.replace_partitions(
        RAW_SHARDS, collect_partition_values(restated_shards, "shard"), restated_shards
    )

    deletes, inserts = (
        to_staged(
            with_keys(
                changes.filter(isnotnull(state)).select(*VISIT_KEYS, f"{state}.*")
            )
        )
        for state in ("before", "after")
    )
    if affected_dates := collect_partition_values(
        union_by_name(deletes, inserts), "session_date"
    ):
        delete_and_insert_rows(
            store, STAGED_SESSIONS, ("user_pseudo_id", "visit_id"), deletes, inserts
        )
        sessions = from_staged(store.read(STAGED_SESSIONS, affected_dates))
        refresh_performance(
            store, sessions, build_spend_view(store.read(RAW_SPEND)), affected_dates
        )
    store.commit(revision=revision)


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the sessions that the restated shards would add, remove or change, without publishing them."""
    return compute_restatement_impact(
        WEB_SESSIONS.read(spark, source_dir), RESTATED_SESSIONS.read(spark, source_dir)
    )


def restated_shard_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full build, apply the restated shards, and return the stored channel performance fact."""
    store = TableStore.temporary(spark)
    build_restatable_tables(
        store, WEB_SESSIONS.read(spark, source_dir), AD_SPEND.read(spark, source_dir)
    )
    apply_restatement(store, RESTATED_SESSIONS.read(spark, source_dir))
    return store.read(CHANNEL_PERFORMANCE)


def _select_before_and_after(df: DataFrame, value: Column) -> DataFrame:
    """Return each visit's session `value` as `before` and `after`, using a single aggregation to avoid a join."""
    sort_key = struct("session_start", -col("revision"), value.alias("value"))
    return df.groupBy(*VISIT_KEYS).agg(
        *(
            F.min(when(col(f"is_{state}"), sort_key))["value"].alias(state)
            for state in ("before", "after")
        ),
        expr("bool_or(is_before != is_after) AS is_touched"),
    )


def _to_raw_shards(export: DataFrame, revision: int) -> DataFrame:
    suffix = col("shard_suffix")
    partition_value = when(
        suffix.rlike(r"\A[0-9a-z][0-9a-z_]{0,30}\z"), suffix
    ).otherwise(md5(suffix))
    return raw_rows(export, "shard_suffix").withColumns(
        {"shard": partition_value, "revision": lit(revision)}
    )
