"""Tests for quality metrics against a Python reference, and for the label model against known accuracies and labels."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm.label_model import LabelModel
from millrace.llm.quality import (
    RULES,
    fit_label_model,
    score_quality,
    filter_by_quality,
    add_quality_metrics,
    build_rule_report,
)
from millrace.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_for_edge_case_and_long_texts(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_prose(rng, 150_000) * 2]
    texts += ["".join(rng.choices("ab é#\n\n  \t", k=60)) for _ in range(200)]
    expected = [
        (doc_id, *brute_force_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            add_quality_metrics(make_corpus_df(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_label_model_estimates_rule_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct, has_vote = (
        rng.random((len(true_labels), 5)) < probability
        for probability in (accuracies, 0.8)
    )
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    model = LabelModel.from_counts(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.good_share == pytest.approx(0.7, abs=0.01)


def test_single_rule_failure_is_tolerated_but_hard_thresholds_are_enforced(spark):
    rng = Random(1)
    texts = [
        generate_prose(rng).replace(".", ""),
        generate_prose(rng).replace(" ", "$$$ "),
        generate_prose(rng, 49),
        generate_prose(rng, 50),
    ]
    metrics_df = add_quality_metrics(
        make_corpus_df(spark, texts + [generate_prose(rng) for _ in range(60)])
    )
    scored_rows = (
        score_quality(metrics_df, fit_label_model(metrics_df))
        .orderBy("doc_id")
        .collect()
    )
    assert -1 in scored_rows[0].votes
    assert [row.kept for row in scored_rows] == [True, False, False] + [True] * 61
    assert [
        row.rule
        for row in build_rule_report(metrics_df).where("bad_vote < 0").collect()
    ] == [rule.name for rule in RULES]


def test_quality_predictions_match_unseen_labels(spark, large_dir):
    result_pdf = quality_verdicts(spark, large_dir).drop("quality").toPandas()
    assert result_pdf.base_failed.equals(
        (result_pdf.n_words < 50) | (2 * result_pdf.n_repeat_words > result_pdf.n_words)
    )
    assert not result_pdf.kept[result_pdf.base_failed].any()
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    kept_by_label = (
        result_pdf[~result_pdf.base_failed].merge(labels).groupby("quality").kept
    )
    assert kept_by_label.mean()[1] > 0.995 and kept_by_label.mean()[0] < 0.02


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_prose(Random(2))
    docs = make_corpus_df(
        spark,
        [*EDGE_CASE_TEXTS, text, text, text],
        [0] * len(EDGE_CASE_TEXTS) + [1, 1, None],
    )
    filtered_df = filter_by_quality(with_conflicting_columns(docs))
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, text),
        (1, text),
        (1, text),
    ]
    assert_input_columns_preserved(filtered_df)
