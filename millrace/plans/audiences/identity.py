"""Identity resolution: group visitor ids into persons when shared accounts link them, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull

from millrace.functions.measures import sum_usd
from millrace.operators.components import EDGES_PER_TASK, connected_components
from millrace.operators.skew import salted_lookup_join
from millrace.plans.layers.sessions import VISITOR_KEY, sales, build_sessions
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.scratch import materialise


def link_visitors(
    export: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return each signed-in visitor's `component`, and the `person_accounts` count of multi-account components.

    Each visitor is represented by their minimum account id. The graph then has only accounts as nodes, and
    edges only where a browser was used with multiple accounts, which is a small fraction of all links.
    """
    links = materialise(
        export.select(VISITOR_KEY, "account_id").dropna().distinct(), "links"
    )
    visitor_nodes = links.groupBy(VISITOR_KEY).agg(F.min("account_id").alias("node"))
    edges = salted_lookup_join(
        links, visitor_nodes, VISITOR_KEY, links.columns
    ).selectExpr("node", "account_id AS neighbour")
    components = connected_components(edges, edges_per_task)
    visitor_components = salted_lookup_join(
        visitor_nodes, components, "node", [VISITOR_KEY], "left"
    )
    return (
        visitor_components.select(
            VISITOR_KEY, coalesce("component", "node").alias("component")
        ),
        components.groupBy("component").agg(count("*").alias("person_accounts")),
    )


def resolve_identities(
    export: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each visitor to a person id (the minimum linked visitor id), with visitor, account and revenue totals."""
    visitor_components, account_counts = link_visitors(export, edges_per_task)
    revenue = (
        build_sessions(export.filter(isnotnull(VISITOR_KEY)))
        .groupBy(VISITOR_KEY)
        .agg(*sales())
        .drop("purchases")
    )
    visitors = materialise(
        revenue.join(visitor_components, VISITOR_KEY, "left"), "visitors"
    )

    signed_in = visitors.filter("component IS NOT NULL")
    totals = signed_in.groupBy("component").agg(
        F.min(VISITOR_KEY).alias("person_id"),
        count("*").alias("person_visitors"),
        sum_usd("revenue_usd").alias("person_revenue_usd"),
    )
    persons = totals.join(account_counts, "component", "left").fillna(
        {"person_accounts": 1}
    )
    identified_visitors = salted_lookup_join(
        signed_in, persons, "component", [VISITOR_KEY]
    ).select(
        VISITOR_KEY,
        "person_id",
        "person_visitors",
        "person_accounts",
        "person_revenue_usd",
    )
    anonymous_visitors = visitors.filter("component IS NULL").selectExpr(
        VISITOR_KEY,
        f"{VISITOR_KEY} AS person_id",
        "1L AS person_visitors",
        "0L AS person_accounts",
        "revenue_usd AS person_revenue_usd",
    )
    return identified_visitors.unionByName(anonymous_visitors)


def cross_device_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve browser ids to persons, so that users and their revenue are counted once across devices."""
    return resolve_identities(WEB_SESSIONS.read(spark, source_dir))
