"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from importlib import import_module
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.frames import prefilter_by_ids, with_texts
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.near_duplicates import drop_near_duplicates, near_duplicates
from millrace.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_input_columns_preserved,
    make_corpus_df,
    apply_random_edits,
    generate_words,
    generate_prose,
    compute_component_ids,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts):
    shingle_sets = list(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component_ids = compute_component_ids(range(len(texts)), edges)
    return [
        (i, len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in shingle_sets
    ]


def generate_near_duplicate_texts():
    """Generate a shuffled corpus covering several duplication patterns.

    Includes a large cluster of varying length and similarity, a chain of successive edits, exact duplicates,
    texts that share a passage, and the edge-case texts.
    """
    rng = Random(1)
    base = generate_prose(rng, 150)
    passage = generate_prose(rng, 80)
    chain = [generate_prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    overlapping = [
        f"{passage} {generate_prose(rng, rng.randint(5, 70))}" for _ in range(70)
    ]
    texts = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(120)] + [
        generate_prose(rng)
    ] * 30
    texts += [
        apply_random_edits(rng, base[: rng.randint(600, 900)], rng.randint(0, 3))
        for _ in range(25)
    ]
    texts += (
        chain
        + overlapping
        + [apply_random_edits(rng, text, 2) for text in overlapping[::3]]
        + EDGE_CASE_TEXTS
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_words", [10**6, 3_000])
def test_components_match_brute_force_regardless_of_tile_size(spark, tile_words):
    texts = generate_near_duplicate_texts()
    assert collect_sorted_tuples(
        near_duplicates(make_corpus_df(spark, texts), tile_words=tile_words),
        *RESULT_COLUMNS,
    ) == brute_force_near_duplicates(texts)


def test_texts_without_candidate_matches_are_not_shuffled(spark, monkeypatch):
    rng, shuffled_ids = Random(5), []
    base = generate_prose(rng, 150)
    texts = [apply_random_edits(rng, base, 1) for _ in range(20)] + [
        " ".join(generate_words(rng, 50)) for _ in range(100)
    ]

    def spy_with_texts(ids_df, docs):
        shuffled_ids.append(
            {doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")}
        )
        return with_texts(ids_df, docs)

    monkeypatch.setattr(
        import_module(near_duplicates.__module__), "with_texts", spy_with_texts
    )
    assert collect_sorted_tuples(
        near_duplicates(make_corpus_df(spark, texts), tile_words=3_000), *RESULT_COLUMNS
    ) == brute_force_near_duplicates(texts)
    assert len(shuffled_ids) > 1 and all(ids <= set(range(20)) for ids in shuffled_ids)


@pytest.mark.parametrize("masks", [1, 8, 2**18])
def test_prefilter_keeps_each_requested_document_once_regardless_of_filter_size(
    spark, masks
):
    docs = spark.range(-500, 500).selectExpr(
        "int(id) AS doc_id", "string(id) AS text", "0 AS mask"
    )
    ids_df = spark.range(-500, 500, 5).toDF("doc_id")
    result_df = prefilter_by_ids(docs, ids_df.union(ids_df), masks).filter(
        "doc_id % 5 = 0"
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, str(doc_id)) for doc_id in range(-500, 500, 5)
    ]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    rng = Random(2)
    first = generate_words(rng, 104)
    second = generate_words(rng, 104)
    long_words = generate_words(rng, 200_000)
    with_new_suffix = long_words[:150_000] + generate_words(rng, 50_000)
    texts = [
        " ".join(words)
        for words in (
            first,
            first[:79],
            second,
            second[:78],
            long_words,
            long_words[5:],
            with_new_suffix,
        )
    ]
    assert collect_sorted_tuples(
        near_duplicates(make_corpus_df(spark, texts)), "component_id"
    ) == [(0,), (0,), (2,), (3,), (4,), (4,), (6,)]


def test_lsh_finds_pairs_at_threshold_with_few_false_positives():
    config, rng = SimilarityConfig(), Random(3)

    def measure_collision_rate(n_shared, n_unique):
        texts = []
        for _ in range(1_500):
            words = generate_words(rng, n_shared + 2 * n_unique + 4)
            texts += [
                " ".join(words[n_unique:]).encode(),
                " ".join(words[:-n_unique]).encode(),
            ]
        half_keys = config.halves(
            config.hashed_shingles(TextBatch.of(pa.array(texts)).words())
        )
        return np.mean(config.share_a_table(half_keys[::2], half_keys[1::2]))

    assert config.collection_size == 20
    assert measure_collision_rate(n_shared=30, n_unique=5) == 1
    assert measure_collision_rate(n_shared=4, n_unique=18) < 0.005


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    text = generate_prose(Random(4))
    docs = make_corpus_df(
        spark, [text, text, text, "short", text, None, None], [5, 5, 7, 7, None, 8, 9]
    )
    expected = [
        (None, 116, None, True),
        (5, 116, 5, True),
        (7, 116, 5, False),
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]
    assert collect_sorted_tuples(near_duplicates(docs), *RESULT_COLUMNS) == expected
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (5,),
        (8,),
        (9,),
    ]
    assert_input_columns_preserved(deduplicated_df)
