"""Tests comparing the generic operators with naive implementations on synthetic, skewed data."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    collect_list,
    count,
    desc,
    expr,
    spark_partition_id,
)

from millrace.operators.bootstrap import bootstrap_sums
from millrace.operators.calendar import fill_missing_days
from millrace.operators.components import connected_components
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.frames import create_small_dataframe
from millrace.operators.keysets import KeySet
from millrace.operators.removal import delete_rows
from millrace.operators.running import (
    SLICE_COLUMN,
    running_count_if,
    highest,
    look_ahead,
    look_back,
    running_min,
)
from millrace.operators.skew import (
    MIN_SKEWED_ROWS_SETTING,
    find_skewed_keys,
    salted_lookup_join,
    compute_salt_counts,
    get_shuffle_parallelism,
)
from millrace.operators.upsert import upsert
from millrace.session import setting
from millrace.sources.store import Table
from tests.support import assert_same_rows, find_plan_nodes, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half the rows, most with the same `moment` value."""
    return spark.range(3_000).selectExpr(
        "if(id % 2 = 0, 0, 1 + id % 499) AS key",
        "if(id % 10 < 8, 50, pmod(hash(id), 100)) AS moment",
        "id",
        "nullif(pmod(hash(id, 1), 1000) * int(id % 7 = 0), 0) AS value",
    )


@pytest.mark.parametrize("least_rows", [2, 200])
def test_only_dominant_key_is_detected_as_skewed(spark, skewed, least_rows):
    with setting(spark, MIN_SKEWED_ROWS_SETTING, least_rows):
        assert find_skewed_keys(skewed, "key", ["id"]) == [0]


def test_small_table_has_no_skewed_keys(skewed):
    assert find_skewed_keys(skewed, "key", ["id"]) == []


@pytest.mark.parametrize("least_rows", [2, 10**6])
@pytest.mark.parametrize(("look", "direction"), [(look_back, asc), (look_ahead, desc)])
def test_running_aggregates_match_plain_window(
    spark, skewed, look, direction, least_rows
):
    window = Window.partitionBy("key").orderBy(direction("moment"), direction("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_aggs = {
        "seen": count("value"),
        "top": F.max("value"),
        "bottom": F.min("value"),
    }
    running_aggs = {
        "seen": running_count_if(expr("value > 0")),
        "top": highest("value"),
        "bottom": running_min("value"),
    }
    with setting(spark, MIN_SKEWED_ROWS_SETTING, least_rows):
        actual_df = look(skewed, "key", ("moment", "id"), **running_aggs).drop(
            SLICE_COLUMN
        )
    assert_same_rows(
        actual_df,
        skewed.withColumns(
            {name: agg.over(window) for name, agg in window_aggs.items()}
        ),
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_is_sliced_despite_tied_timestamps(spark, skewed):
    sliced_df = look_back(skewed, "key", ("moment", "id"), top=highest("value"))
    max_slice_rows = (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows <= 1_500 / get_shuffle_parallelism(spark)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark, skewed, how):
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "string(id) AS label")
    joined_df = salted_lookup_join(skewed, lookup_df, "key", ["id"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1_500
        )


def test_salts_are_bounded_and_not_broadcast_on_large_cluster(spark, plan_of):
    df = spark.range(30_000).selectExpr("id % 300 AS key", "id")
    lookup_df = spark.range(300).toDF("key")
    with setting(spark, MIN_SKEWED_ROWS_SETTING, 2), setting(
        spark, "spark.sql.shuffle.partitions", 20_000
    ):
        salt_counts = compute_salt_counts(df, "key", ["id"])
        assert "Broadcast" not in plan_of(
            salted_lookup_join(df, lookup_df, "key", ["id"])
        )
    assert len(salt_counts) == 300 and 20_000 <= sum(salt_counts.values()) < 40_000


def test_deduplication_groups_null_keys_and_sorts_nulls_first(spark):
    df = create_small_dataframe(
        spark, [(None, 2), (None, 1), ("a", 1), ("a", None)], "key string, place int"
    )
    assert collect_sorted_tuples(deduplicate_by_key(df, ["key"], "place")) == [
        (None, 1),
        ("a", None),
    ]


def test_key_matching_is_null_safe(spark, store):
    matched_rows = [(None, None), (None, 2), ("a", 4)]
    unmatched_rows = [("a", 1), ("b", 3), ("c", 5)]
    df, keys_df = (
        create_small_dataframe(spark, rows, "name string, id bigint")
        for rows in (matched_rows + unmatched_rows, matched_rows)
    )
    key_set = KeySet(keys_df, ["name", "id"], partition_by="name")
    assert key_set.partitions == {None, "a"}
    assert collect_sorted_tuples(key_set.within_range(df)) == [*matched_rows, ("b", 3)]
    assert collect_sorted_tuples(key_set.keep_in(df)) == matched_rows
    table = Table("named", partition_by="name")
    store.replace(table, df)
    assert delete_rows(store, table, key_set) == key_set.partitions
    assert collect_sorted_tuples(store.read(table)) == unmatched_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("masks_per_pass", "passes"), [(1, 4), (40, 2), (10**6, 1)])
def test_delete_rows_matches_filter_and_shuffles_only_keys(
    spark, store, written, plan_of, masks_per_pass, passes
):
    table = Table("parts", partition_by="part")
    delete_condition = "id < 6000 AND id % 3 != 1 AND (id % 7 < 3 OR id % 64 = 63)"
    df = spark.range(9_000, numPartitions=3).selectExpr(
        "id", "nullif(id % 3, 0) AS part", "md5(string(id)) AS wide"
    )
    store.replace(table, df, rebalance=False)
    untouched_files = store.read(table, {"1"}).inputFiles()
    delete_keys = KeySet(df.where(delete_condition), ["id"])
    written.clear()
    assert delete_rows(store, table, delete_keys, masks_per_pass=masks_per_pass) == {
        None,
        "2",
    }
    assert_same_rows(store.read(table), df.where(f"NOT ({delete_condition})"))
    assert store.read(table, {"1"}).inputFiles() == untouched_files

    match_plan, *rewrite_plans = map(plan_of, written)
    assert "wide#" not in match_plan and len(rewrite_plans) == passes
    assert not any(find_plan_nodes(plan, "Exchange") for plan in rewrite_plans)

    folders = store.folders(table)
    assert (
        delete_rows(store, table, delete_keys) == set()
        and store.folders(table) == folders
    )


def test_range_filter_stays_selective_with_outlier_ids(spark):
    seconds_per_day = 86_400
    keys_df = create_small_dataframe(
        spark, [(-1,), (200 * 86_400,), (2**62,)], "id bigint"
    )
    assert collect_sorted_tuples(
        KeySet(keys_df, ["id"]).within_range(
            spark.range(seconds_per_day, 365 * seconds_per_day, seconds_per_day)
        )
    ) == [(200 * seconds_per_day,)]


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, edges_per_task):
    rng = Random(1)
    nodes = rng.sample(range(-(10**6), 10**6), 900)
    chain = nodes[:300]
    star = nodes[300:500]
    other_nodes = nodes[500:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *((rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(150)),
        (2**63 - 1, -(2**63)),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "node bigint, neighbour bigint"),
        edges_per_task,
    )
    components = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(members) for _, members in components} == brute_force_components(
        edges
    )
    assert all(len(members) == len(set(members)) for _, members in components)


def test_bootstrap_sums_have_expected_mean_and_standard_deviation(spark):
    values = np.repeat(np.arange(40.0) ** 2, 5)
    counts = [*(("a", value, 5) for value in np.unique(values)), ("b", 3.0, 7)]
    counts = create_small_dataframe(
        spark, counts, "name string, value double, count bigint"
    )
    sums_df = bootstrap_sums(counts, "name", replicates=4_000, values_per_bucket=8)
    totals = sums_df.toPandas().groupby("name").total
    assert totals.mean()["a"] == pytest.approx(values.sum(), rel=0.01)
    assert totals.std()["a"] == pytest.approx(
        values.std() * len(values) ** 0.5, rel=0.05
    )
    assert set(totals.get_group("b")) == {21.0}
    assert collect_sorted_tuples(sums_df) == collect_sorted_tuples(
        bootstrap_sums(counts.repartition(5), "name", 4_000, values_per_bucket=8)
    )


def test_fills_missing_days_for_every_key(spark):
    first, second, third = (date(2017, 1, day) for day in (1, 2, 3))
    series_df = create_small_dataframe(
        spark,
        [("a", first, 5), ("a", third, 6), ("b", second, 7)],
        "key string, day date, n int",
    )
    filled_rows = collect_sorted_tuples(fill_missing_days(series_df, ["key"], "day"))
    assert [n for *_, n in filled_rows] == [5, 0, 6, 0, 7, 0]
    assert [day for _, day, _ in filled_rows] == [first, second, third] * 2


@pytest.mark.parametrize("order", ["abca", "cbac"])
def test_upsert_is_independent_of_batch_order(spark, store, order):
    table = Table("ranked", partition_by="part")
    batches = {
        "a": [(1, 5, 10), (2, 5, 10), (None, 5, 10)],
        "b": [(1, 4, 20), (1, 3, 30), (2, 6, 20), (3, 1, None)],
        "c": [(None, None, 20), (3, 0, 10)],
    }
    for name in order:
        upsert(
            store,
            table,
            create_small_dataframe(spark, batches[name], "key int, rank int, part int"),
            ["key"],
            "rank",
        )
    assert collect_sorted_tuples(store.read(table)) == [
        (None, None, 20),
        (1, 3, 30),
        (2, 5, 10),
        (3, 0, 10),
    ]
