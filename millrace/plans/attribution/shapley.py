"""Shapley attribution. A coalition's value is the conversion rate of journeys that touch only its channel groups."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from millrace.functions.channels import GROUPS, group_bit
from millrace.plans.attribution.journeys import JOURNEY_KEYS, with_journey
from millrace.plans.layers.sessions import read_complete_sessions

_ALL_GROUPS_MASK = 2 ** len(GROUPS) - 1

# Indexed by coalition size: the probability that exactly that coalition precedes a given group in a random permutation.
_COALITION_WEIGHTS = [
    1 / (len(GROUPS) * comb(len(GROUPS) - 1, size)) for size in range(len(GROUPS))
]


def compute_shapley_values(sessions: DataFrame) -> DataFrame:
    """Compute each group's exact mean marginal contribution to the conversion rate over all permutations.

    Coalitions are encoded as bitmasks, so all journeys aggregate to at most 255 rows. A group that appears in
    no journey contributes nothing to any coalition and does not affect the other groups' values.
    """
    counts_by_group_set = (
        with_journey(sessions)
        .groupBy(*JOURNEY_KEYS)
        .agg(
            bit_or(group_bit()).alias("touched"), bool_or("converts").alias("converts")
        )
        .groupBy("touched")
        .agg(count("*").alias("journeys"), count_if("converts").alias("conversions"))
    )
    coalitions = (
        counts_by_group_set.withColumn(
            "coalition", explode(sequence("touched", lit(_ALL_GROUPS_MASK)))
        )
        .filter("touched & coalition = touched")
        .groupBy("coalition")
        .agg(
            expr("sum(conversions) / sum(journeys) AS worth"),
            expr("sum(journeys) FILTER (WHERE touched = coalition) AS journeys"),
            expr("sum(conversions) FILTER (WHERE touched = coalition) AS conversions"),
        )
    )
    # In the marginal contributions, a coalition's value is added for members and subtracted for non-members.
    is_member = expr("getbit(coalition, bit) = 1")
    weights = lit(_COALITION_WEIGHTS)
    size = bit_count("coalition")
    signed_weight = when(is_member, get(weights, size - 1)).otherwise(
        -get(weights, size)
    )
    return (
        coalitions.select(
            "*", posexplode(lit(list(GROUPS))).alias("bit", "channel_group")
        )
        .groupBy("channel_group")
        .agg(
            F.sum(when(is_member, col("journeys"))).alias("journeys"),
            F.sum(when(is_member, col("conversions"))).alias("conversions"),
            F.sum(signed_weight * col("worth")).alias("shapley_value"),
        )
        .filter("journeys > 0")
    )


def shapley_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each channel group's Shapley contribution to the overall journey conversion rate."""
    return compute_shapley_values(read_complete_sessions(spark, source_dir))
