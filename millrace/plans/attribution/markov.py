"""Markov attribution: credit each channel group by its removal effect in a first-order Markov chain of visits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_small_dataframe
from millrace.plans.attribution.journeys import with_journey
from millrace.plans.layers.sessions import read_complete_sessions

_START_STATE = None
_SCHEMA = (
    "channel_group string, base_probability double, probability_without double,"
    " removal_effect double, credited_conversions double"
)


class _MarkovChain:
    """Observed transition counts, aggregated in Spark. With eight groups, the driver collects at most 144 rows."""

    def __init__(self, sessions: DataFrame):
        self.moves = Counter()
        self.visits = Counter()
        self.conversions = Counter()
        transition_counts = (
            with_journey(sessions)
            .groupBy("previous_group", "channel_group", "converts")
            .count()
        )
        for origin, group, converts, count in transition_counts.collect():
            self.moves[origin, group] += count
            self.visits[group] += count
            self.conversions[group] += count if converts else 0
        self.journeys = sum(self.moves[_START_STATE, group] for group in self.visits)

    def chance_to_convert(self, groups: Sequence[str]) -> float:
        """Return the conversion probability, treating journeys that enter a group outside `groups` as lost."""
        transition_probs = np.array(
            [
                self.moves[origin, group] / self.visits[origin]
                for origin in groups
                for group in groups
            ]
        )
        conversion_probs = np.array(
            [self.conversions[group] / self.visits[group] for group in groups]
        )
        absorption_probs = np.linalg.solve(
            np.eye(len(groups)) - transition_probs.reshape(len(groups), len(groups)),
            conversion_probs,
        )
        return (
            float(
                np.dot(
                    [self.moves[_START_STATE, group] for group in groups],
                    absorption_probs,
                )
            )
            / self.journeys
        )


def compute_removal_effects(sessions: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each group, and allocate conversions by removal effect."""
    chain = _MarkovChain(sessions)
    groups = sorted(chain.visits)
    conversions = chain.conversions.total()
    base_prob = conversions / chain.journeys if conversions else 0.0
    prob_without = {
        group: chain.chance_to_convert([other for other in groups if other != group])
        for group in groups
    }
    effects = {
        group: max(0.0, 1 - prob_without[group] / base_prob) if base_prob else 0.0
        for group in groups
    }
    scale_factor = conversions / sum(effects.values()) if conversions else 0.0
    rows = [
        (
            group,
            base_prob,
            prob_without[group],
            effects[group],
            effects[group] * scale_factor,
        )
        for group in groups
    ]
    return create_small_dataframe(sessions.sparkSession, rows, _SCHEMA)


def markov_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute conversions to channel groups in proportion to their removal effects."""
    return compute_removal_effects(read_complete_sessions(spark, source_dir))
