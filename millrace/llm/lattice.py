"""Multi-probe locality-sensitive hashing (LSH) with the E8 lattice, the best known quantiser in eight dimensions.

Each hash table randomly projects a unit vector onto a few 8-dimensional blocks and decodes each block to its nearest
lattice point (Conway and Sloane, 1982). These points define the vector's home cell. The vector also probes the adjacent
cells with the nearest boundaries. Two vectors collide if the home cell of one is a home or probed cell of the other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations, product
from math import ceil, log, sqrt

import numpy as np

from millrace.llm.arrays import mix, make_hash_multipliers


def _shortest_vectors() -> np.ndarray:
    basis = np.eye(8)
    int_vectors = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_int_vectors = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array(int_vectors + half_int_vectors)


# Offsets from a lattice point to its 240 nearest neighbours, each of which shares a Voronoi facet with it.
NEIGHBOURS = _shortest_vectors()

# Per-coordinate standard deviation of the projected difference between two vectors at the similarity threshold.
_SPREAD = 0.13
_TRIALS = 4000
_VALUES_PER_BATCH = 2_000_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 points along the last axis: all integers or all half-integers, with an even sum."""
    int_points = _nearest_with_even_sum(points)
    half_int_points = _nearest_with_even_sum(points - 0.5) + 0.5
    int_is_nearer = ((points - int_points) ** 2).sum(axis=-1) <= (
        (points - half_int_points) ** 2
    ).sum(axis=-1)
    return np.where(int_is_nearer[..., None], int_points, half_int_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, errors)


def probes_home_cell(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return whether a vector's home and probe keys (last axis) include the other vector's home key."""
    return (keys == other_keys[..., :1]).any(axis=-1)


@dataclass(frozen=True)
class LatticeTables:
    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        threshold: float,
        recall: float,
        num_vectors: int,
        vectors_per_cell: int = 500,
        probes: int = 2,
        seed: int = 0,
    ) -> LatticeTables:
        """Choose enough blocks to partition `num_vectors` unrelated vectors into cells of `vectors_per_cell`, then
        enough tables for a pair at the `threshold` cosine similarity to collide with probability `recall`.

        Collision probability depends only on a pair's distance, so it is estimated by Monte Carlo simulation.
        """
        config = cls(1, 1, probes, _SPREAD / sqrt(2 - 2 * min(threshold, 0.999)), seed)
        random_collision_rate = replace(config, probes=0)._meeting_rate(cosine=0)
        config = replace(
            config,
            blocks=max(
                1,
                ceil(
                    log(vectors_per_cell / max(num_vectors, 1))
                    / log(random_collision_rate)
                ),
            ),
        )
        return replace(
            config,
            tables=ceil(log(1 - recall) / log(1 - config._meeting_rate(threshold))),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit cell keys for each unit vector and table: the home key followed by the probe keys."""
        dimensions = unit_vectors.shape[1]
        shape = (self.tables, self.blocks, 8)
        rng = np.random.default_rng([self.seed, dimensions])
        projection = self.scale * rng.standard_normal((dimensions, *shape))
        shift = rng.uniform(0, 2, shape)
        num_batches = ceil(
            len(unit_vectors)
            * self.tables
            * self.blocks
            * len(NEIGHBOURS)
            / _VALUES_PER_BATCH
        )
        cell_keys = [
            self._cells(np.tensordot(batch, projection, 1) + shift)
            for batch in np.array_split(unit_vectors, num_batches or 1)
        ]
        return mix(
            np.concatenate(cell_keys)
            + make_hash_multipliers(self.tables, dimensions)[:, None]
        ).view(np.int64)

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Compute home and probe keys. Keys are linear in the lattice point, so each neighbour is a constant offset."""
        multipliers = make_hash_multipliers(8 * self.blocks, self.seed).reshape(
            self.blocks, 8
        )
        home_points = nearest_points(points)
        home_keys = (
            (2 * home_points).astype(np.int64).view(np.uint64) * multipliers
        ).sum(axis=(-2, -1))[..., None]
        key_offsets = (
            multipliers @ (2 * NEIGHBOURS.T).astype(np.int64).view(np.uint64)
        ).ravel()
        probe_scores = ((home_points - points).reshape(-1, 8) @ NEIGHBOURS.T).reshape(
            *points.shape[:-2], len(key_offsets)
        )
        nearest_facets = np.argpartition(probe_scores, self.probes, axis=-1)[
            ..., : self.probes
        ]
        return np.concatenate(
            [home_keys, home_keys + key_offsets[nearest_facets]], axis=-1
        )

    def _meeting_rate(self, cosine: float) -> float:
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_TRIALS, self.blocks, 8))
        perturbed_points = points + self.scale * sqrt(
            2 - 2 * cosine
        ) * rng.standard_normal(points.shape)
        keys = self._cells(points)
        other_keys = self._cells(perturbed_points)
        return (
            (
                probes_home_cell(keys, other_keys) | probes_home_cell(other_keys, keys)
            ).sum()
            + 1
        ) / (_TRIALS + 2)
