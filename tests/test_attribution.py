"""Test attribution on small, hand-checkable journeys, and the Markov model against a brute-force reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from millrace.plans.attribution.assists import count_assists
from millrace.plans.attribution.markov import (
    markov_attribution,
    compute_removal_effects,
)
from millrace.plans.attribution.paths import count_paths
from millrace.plans.attribution.rules import attribute_by_rules
from millrace.plans.attribution.shapley import compute_shapley_values
from tests.support import (
    assert_close,
    complete_sessions,
    run_reference_query,
    collect_sorted_tuples,
    make_visit,
)

SECONDS_PER_WEEK = 7 * 86_400


@pytest.fixture
def sessions(spark):
    """Sessions for two visitors: one converts on their third weekly visit and then returns; the other never converts."""
    return complete_sessions(
        spark,
        make_visit("1", 1, "2017-01-01", "Social"),
        make_visit("1", 2, "2017-01-08", "Display"),
        make_visit("1", 3, "2017-01-15", "Direct", usd=84),
        make_visit("1", 4, "2017-01-15", "Direct"),
        make_visit("2", 1, "2017-01-01", "Social"),
        make_visit("2", 2, "2017-01-02", "Social"),
    )


def test_rule_based_models_allocate_same_total_revenue(sessions):
    revenue_by_model = defaultdict(list)
    for model, _, _, usd in collect_sorted_tuples(attribute_by_rules(sessions)):
        revenue_by_model[model].append(round(usd, 9))
    # Values are ordered by channel group: Direct, Display, Social.
    assert revenue_by_model == {
        "first_touch": [0, 0, 84],
        "last_touch": [84, 0, 0],
        "last_non_direct": [0, 84, 0],
        "linear": [28, 28, 28],
        "time_decay": [48, 24, 12],
    }


def test_paths_end_at_conversion_and_collapse_consecutive_repeats(sessions):
    assert collect_sorted_tuples(
        count_paths(sessions), "path", "steps", "mean_seconds_to_convert"
    ) == [
        ("Direct", 1, None),
        ("Social", 1, None),
        ("Social > Display > Direct", 3, 2 * SECONDS_PER_WEEK),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_long_bot_path_is_not_truncated(spark):
    groups = ["Social", "Social", "Direct"] * 400
    sessions = complete_sessions(
        spark, *(make_visit(visit_id=i, group=group) for i, group in enumerate(groups))
    )
    assert collect_sorted_tuples(count_paths(sessions), "path") == [
        (" > ".join(["Social", "Direct"] * 400),)
    ]


@pytest.mark.parametrize(
    ("seconds", "groups"),
    [
        (2 * SECONDS_PER_WEEK, "Display Social"),
        (SECONDS_PER_WEEK, "Display"),
        (SECONDS_PER_WEEK - 1, "(none)"),
    ],
)
def test_assist_lookback_boundary_is_inclusive(sessions, seconds, groups):
    assert collect_sorted_tuples(
        count_assists(sessions, seconds), "assisting_group"
    ) == [(group,) for group in groups.split()]


def test_shapley_values_sum_to_conversion_rate(sessions):
    assert [
        value for *_, value in collect_sorted_tuples(compute_shapley_values(sessions))
    ] == pytest.approx([1 / 9] * 3)


def test_removal_effects_are_zero_without_conversions(spark):
    assert collect_sorted_tuples(
        compute_removal_effects(complete_sessions(spark, make_visit()))
    ) == [("Direct", 0.0, 0.0, 0.0, 0.0)]


def iterate_conversion_probability(transitions, removed_group=None):
    probs = {"converted": 1.0}
    for _ in range(2_000):
        for origin, counts in transitions.items():
            if origin != removed_group:
                probs[origin] = (
                    sum(n * probs.get(target, 0.0) for target, n in counts.items())
                    / counts.total()
                )
    return probs["start"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("source", ["medium_dir", "rough_dir"])
def test_markov_attribution_matches_iterative_reference(spark, request, source):
    source_dir = request.getfixturevalue(source)
    journeys = run_reference_query(
        source_dir, "SELECT touched, converted FROM journeys"
    )
    transitions = defaultdict(Counter)
    for touchpoints, converted in journeys.itertuples(index=False):
        for origin, target in pairwise(
            ["start", *touchpoints, "converted" if converted else "lost"]
        ):
            transitions[origin][target] += 1
    baseline = iterate_conversion_probability(transitions)
    effects = {
        group: 1 - iterate_conversion_probability(transitions, group) / baseline
        for group in transitions.keys() - {"start"}
    }
    conversions_per_effect = journeys.converted.sum() / sum(effects.values())

    expected = [
        (
            group,
            baseline,
            baseline * (1 - effect),
            effect,
            effect * conversions_per_effect,
        )
        for group, effect in effects.items()
    ]
    assert_close(
        collect_sorted_tuples(markov_attribution(spark, source_dir)), sorted(expected)
    )
