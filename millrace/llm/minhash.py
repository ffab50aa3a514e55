"""Word shingling and MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes separate minhashes for every hash table. Here each text gets two small collections of half
keys, and each (left, right) pair forms the key for one table. For example, 2 x 20 half keys of 3 minhashes give 400
tables keyed on 6 minhashes, using 120 minhashes instead of 2,400.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np

from millrace.llm.arrays import (
    lengths_to_bounds,
    mix,
    make_hash_multipliers,
    concat_ranges,
    factorize_rows,
    run_starts,
    segment_ids,
    segment_sums,
)
from millrace.llm.texts import WordSpans


@dataclass(frozen=True)
class SortedSets:
    """Sets stored in a flat array. Set i is values[bounds[i]:bounds[i + 1]], in ascending order."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def distinct(cls, values: np.ndarray, bounds: np.ndarray) -> SortedSets:
        values = values.copy()
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        is_first = run_starts(values, segment_ids(bounds))
        return cls(values[is_first], lengths_to_bounds(segment_sums(is_first, bounds)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. `percent` is the Jaccard similarity threshold over shingles of `shingle_words` words.

    The half-key collections are sized so that the false negative rate at the threshold is at most `miss_rate`.
    The rate drops steeply above the threshold: with the defaults it is 1 in a million at 80 percent similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    minhashes_per_half: int = 3
    miss_rate: float = 5e-5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_rate between 0 and 1"
            )

    @property
    def collection_size(self) -> int:
        """Number of half keys per side. Two texts share an LSH bucket if they share a half key on both sides."""
        return ceil(
            log(self.miss_rate / 2)
            / log(1 - (self.percent / 100) ** self.minhashes_per_half)
        )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: int
    ) -> np.ndarray:
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def hashed_shingles(self, words: WordSpans) -> SortedSets:
        """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
        columns, bounds = self._shingles(words.hashes(), words)
        weights = make_hash_multipliers(self.shingle_words, self.seed)
        return SortedSets.distinct(
            mix(
                sum(
                    column * weight
                    for column, weight in zip(columns, weights, strict=True)
                )
            ),
            bounds,
        )

    def exact_shingles(self, words: WordSpans) -> SortedSets:
        """Return each text's shingles as collision-free integer IDs starting at 0."""
        columns, bounds = self._shingles(words.encoded()[0] + 1, words)
        return SortedSets.distinct(factorize_rows(*columns), bounds)

    def halves(self, shingles: SortedSets) -> np.ndarray:
        """Return one row of half keys per set of hashes, left collection first. Empty sets get all zeros."""
        key_count = 2 * self.collection_size
        non_empty = shingles.sizes > 0
        starts = shingles.bounds[:-1][non_empty]
        multipliers = make_hash_multipliers(
            key_count * self.minhashes_per_half, self.seed + 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles.values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        half_keys = np.zeros((len(non_empty), key_count), np.uint64)
        half_keys[non_empty] = (
            mix(minhashes ^ multipliers[:, None])
            .reshape(key_count, self.minhashes_per_half, -1)
            .sum(axis=1)
            .T
        )
        return half_keys.view(np.int64)

    def share_a_table(
        self, half_keys: np.ndarray, other_keys: np.ndarray
    ) -> np.ndarray:
        return (
            (other_keys == half_keys)
            .reshape(len(other_keys), 2, self.collection_size)
            .any(axis=2)
            .all(axis=1)
        )

    def _shingles(
        self, values: np.ndarray, words: WordSpans
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one column of word values per shingle position, and per-text bounds. Short texts are zero-padded."""
        padding = self.shingle_words - 1
        word_counts = np.diff(words.bounds)
        text_starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
        padded = np.zeros(len(values) + padding * len(word_counts), values.dtype)
        padded[concat_ranges(text_starts, word_counts)] = values
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        starts = concat_ranges(text_starts, shingle_counts)
        return [
            padded[offset:][starts] for offset in range(self.shingle_words)
        ], lengths_to_bounds(shingle_counts)


def cluster_similar_texts(
    words: WordSpans, cell_bounds: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Label each text with the lowest index in its connected component, within the cells delimited by `cell_bounds`.

    An edge joins two texts that share an LSH bucket and whose exact Jaccard similarity meets the threshold. Pairs that
    are already connected are skipped and earlier texts are compared first, so near-duplicates of the first text cost
    one comparison each.
    """
    half_keys = similarity.halves(similarity.hashed_shingles(words))
    shingles = similarity.exact_shingles(words)
    sizes = shingles.sizes
    labels = np.arange(len(half_keys))
    doc_freq = np.bincount(shingles.values)
    shared_counts = segment_sums(doc_freq[shingles.values] > 1, shingles.bounds)
    in_text = np.zeros(len(doc_freq), bool)

    for start, end in pairwise(cell_bounds.tolist()):
        cell_labels = labels[start:end]
        for row in range(start + 1, end):
            max_overlap = np.minimum(shared_counts[start:row], shared_counts[row])
            candidates = start + np.flatnonzero(
                similarity.reached(max_overlap, sizes[start:row], sizes[row])
            )
            text_shingles = shingles.values[
                shingles.bounds[row] : shingles.bounds[row + 1]
            ]
            in_text[text_shingles] = True
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch = batch[
                    similarity.share_a_table(half_keys[row], half_keys[batch])
                ]
                is_shared = in_text[
                    shingles.values[concat_ranges(shingles.bounds[batch], sizes[batch])]
                ]
                matches = batch[
                    similarity.reached(
                        segment_sums(is_shared, lengths_to_bounds(sizes[batch])),
                        sizes[batch],
                        sizes[row],
                    )
                ]
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[row])
                    cell_labels[np.isin(cell_labels, labels_to_merge)] = (
                        labels_to_merge.min()
                    )
                    candidates = candidates[labels[candidates] != labels[row]]
                batch_size *= 8
            in_text[text_shingles] = False
    return labels
