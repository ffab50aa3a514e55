"""Tests for lattice hashing, and for embedding near-duplicate detection against brute-force cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm import embedding_duplicates as duplicates
from millrace.llm.embedding_duplicates import embedding_duplicates
from millrace.llm.lattice import (
    NEIGHBOURS,
    LatticeTables,
    nearest_points,
    probes_home_cell,
)
from millrace.operators.frames import create_small_dataframe
from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to `vectors`."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-9, 9, (2_000, 8))
    nearest = nearest_points(points)
    assert (
        len(np.unique(NEIGHBOURS, axis=0)) == 240
        and ((NEIGHBOURS**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOURS.T <= 1).all()


@pytest.mark.parametrize("vectors", [1_000, 50_000, 10**8])
def test_tuned_hash_tables_meet_recall_at_threshold_for_any_corpus_size(vectors):
    rng = np.random.default_rng(1)
    tables = LatticeTables.tuned(0.9, 0.99, vectors)
    base = normalize_vectors(rng.standard_normal((1_500, 64)))
    keys, near_keys, far_keys = (
        tables.keys(x)
        for x in (
            base,
            rotate_to_cosine(rng, base, 0.9),
            rotate_to_cosine(rng, base, 0),
        )
    )
    assert (probes_home_cell(keys, near_keys) | probes_home_cell(near_keys, keys)).any(
        axis=1
    ).mean() > 0.97
    assert (keys[..., 0] == far_keys[..., 0]).mean() * vectors < 3_000


@pytest.mark.parametrize("tile_vectors", [1_000, 8])
def test_links_and_components_match_brute_force_for_any_tile_size(spark, tile_vectors):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((200, 64)))
    dense_cluster = rotate_to_cosine(
        rng, base[[0] * 80], rng.uniform(0.93, 0.999, (80, 1))
    )
    vector_groups = [base, dense_cluster, base[[0, 1, 1, 2]], 7 * base[:5]]
    vector_groups += [
        rotate_to_cosine(rng, base[:40], 0.92),
        rotate_to_cosine(rng, base[40:80], 0.899),
    ]
    vectors = rng.permutation(np.concatenate(vector_groups))
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    result = embedding_duplicates(df, recall=0.99999, tile_vectors=tile_vectors)
    assert collect_sorted_tuples(result) == [
        (i, adjacency[i].sum(), label, label == i) for i, label in component_ids.items()
    ]


def test_handles_invalid_vectors_duplicate_and_null_ids_and_conflicting_columns(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (None, [1.0, 2.0]),
        (20, [1e300, 2e300]),
        (20, None),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    result = embedding_duplicates(
        with_conflicting_columns(
            create_small_dataframe(spark, [*enumerate(invalid * 2), *rows], SCHEMA)
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert collect_sorted_tuples(result) == [
        (None, 0, None, True),
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


@pytest.mark.parametrize(
    ("embedding", "n_links"),
    [("NULL", 0), ("array(9, id)", 1), ("array(9.5BD, id)", 1)],
)
def test_casts_other_embedding_types_to_double(spark, embedding, n_links):
    vectors = spark.range(2).selectExpr(
        "int(id) AS vec_id", f"{embedding} AS embedding"
    )
    assert (
        collect_sorted_tuples(embedding_duplicates(vectors), "n_links")
        == [(n_links,)] * 2
    )


def test_links_dense_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, captured_dfs = np.random.default_rng(3), []
    base = normalize_vectors(rng.standard_normal((400, 64)))
    vectors = np.concatenate([rotate_to_cosine(rng, base[[0] * 3_000], 0.99), base[1:]])
    original_visits = duplicates._visits
    monkeypatch.setattr(
        duplicates,
        "_visits",
        lambda *args: captured_dfs.append(original_visits(*args)) or captured_dfs[-1],
    )
    result = embedding_duplicates(
        create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA),
        tile_vectors=100,
    )
    assert collect_sorted_tuples(result.groupBy("n_links").count()) == [
        (0, 399),
        (2_999, 3_000),
    ]
    assert captured_dfs[0].count() < 15 * len(vectors)
