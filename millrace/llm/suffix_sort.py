"""Suffix and LCP array construction by external induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it sorts after the next suffix in the text, and *S-type* otherwise. An S-type suffix directly
after an L-type one is *LMS* (leftmost S-type); `seeds` holds their positions. Given the sorted LMS suffixes, an
ascending pass over a priority queue sorts all L-type suffixes: each popped suffix pushes its predecessor in the text.
A descending pass then does the same for the S-type suffixes. The LMS suffixes are sorted by recursing on a reduced
text of at most half the length, in which each LMS substring is replaced by its rank (its *name*).

A queue tuple holds a key, a position and the longest common prefix (LCP) with the previous tuple. The LCP of two
suffixes pushed with the same symbol is one plus the minimum LCP of the suffixes popped between them (Fischer, 2011).

Tuples are processed in blocks so that NumPy can vectorize the work. Each queue and array spills to disk beyond
`memory_bytes` and is written sequentially. Each level's text and LMS positions also need random reads, which go
through the OS page cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np

from millrace.llm.arrays import run_starts, stable_argsort
from millrace.llm.spill import BucketQueue, SpillBuffer, spillable_zeros

MEMORY_BYTES = 24 * 1024**2

# Row indices of a block. A key is twice the suffix's first symbol, plus 1 if the suffix was an input to the pass
# rather than induced by it, so inputs sort last within their symbol. An LCP of 0 may also mean unknown.
_KEY, _POSITION, _COMMON = range(3)

_WORKING_BYTES_PER_TUPLE = 96
_SAMPLES_PER_BUCKET = 32


def build_suffix_array(
    text: np.ndarray, depth: int, memory_bytes: int = MEMORY_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a byte array.

    Each LCP value compares a suffix with the previous one and is capped at `depth`, which must not exceed 255.
    """
    if not len(text):
        return np.zeros(0, np.int32), np.zeros(0, np.uint8)
    return _RecursionLevel(text, 256, memory_bytes).sort(depth)


class _RecursionLevel:
    """One recursion level of the sort, over a text whose symbols are less than `alphabet_size`."""

    def __init__(self, text: np.ndarray, alphabet_size: int, memory_bytes: int):
        self.text = text
        self.alphabet = alphabet_size
        self.memory_bytes = memory_bytes
        self.number_type = np.int32 if len(text) < 2**29 else np.int64
        self.block = max(1, memory_bytes // _WORKING_BYTES_PER_TUPLE)
        self.seeds = self._find_seeds()
        # Use smaller buckets than memory requires, so that few suffixes are induced into the bucket being popped.
        num_buckets = max(ceil(len(text) / self.block), min(48, 2 + len(text) // 4096))
        sample_indices = np.random.default_rng(0).integers(
            len(text), size=num_buckets * _SAMPLES_PER_BUCKET
        )
        self.sample = text[sample_indices].astype(np.int64)

    def sort(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        positions = spillable_zeros(
            (len(self.text),), self.number_type, self.memory_bytes
        )
        lcp = spillable_zeros((len(self.text) + 1,), np.uint8, self.memory_bytes)
        end = len(positions)
        for block in self._induce(self._sorted_seeds(depth), depth):
            start = end - block.shape[1]
            positions[start:end], lcp[start + 1 : end + 1] = (
                block[_POSITION, ::-1],
                block[_COMMON, ::-1],
            )
            end = start
        return positions, lcp[:-1]

    def common_prefix(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray,
        max_lcp: np.ndarray | int,
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, capped at `max_lcp`. Comparison starts at offset `known_lcp`."""
        max_lcp = np.minimum(len(self.text) - np.maximum(left, right), max_lcp)
        lcp = np.minimum(known_lcp, max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            steps = np.arange(min(64, 2 + 4096 // len(active)))[:, None]
            offsets = np.minimum(lcp[active] + steps, max_lcp[active] - 1)
            is_match = (
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            )
            match_lengths = np.where(is_match, len(steps), steps).min(axis=0)
            lcp[active] += match_lengths
            active = active[match_lengths == len(steps)]
            active = active[lcp[active] < max_lcp[active]]
        return np.minimum(lcp, max_lcp)

    def _parts(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def _find_seeds(self) -> np.ndarray:
        text = self.text
        is_s_type = spillable_zeros((len(text),), bool, self.memory_bytes)
        for chunk in reversed(list(self._parts(len(text) - 1))):
            # A suffix with the same first symbol as the next suffix inherits its type.
            run_ends = np.flatnonzero(np.append(text[chunk] != text[1:][chunk], True))
            run_types = np.append(text[chunk] < text[1:][chunk], is_s_type[chunk.stop])[
                run_ends
            ]
            is_s_type[chunk] = np.repeat(run_types, np.diff(run_ends, prepend=-1))[:-1]
        lms_positions = SpillBuffer(self.number_type, self.memory_bytes)
        for chunk in self._parts(len(text) - 1):
            lms_positions.append(
                np.flatnonzero(is_s_type[1:][chunk] & ~is_s_type[chunk])
                + chunk.start
                + 1
            )
        return lms_positions.finish()

    def _sorted_seeds(self, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of LMS positions in suffix order, with their LCP values."""
        ranks, alphabet_size = self._name_stretches()
        if alphabet_size < len(ranks):
            order, reduced_lcp = _RecursionLevel(
                ranks, alphabet_size, self.memory_bytes
            ).sort(ceil(depth / 2))
        else:
            indexed_ranks = (
                (ranks[chunk], np.arange(chunk.start, chunk.stop))
                for chunk in self._parts(len(ranks))
            )
            order = self._values_by_key(indexed_ranks, len(ranks))
            reduced_lcp = spillable_zeros((len(ranks),), np.uint8, self.memory_bytes)
        prev_pos = len(self.text)
        for chunk in self._parts(len(order)):
            positions = self.seeds[order[chunk]]
            known_lcp = self.seeds[order[chunk] + reduced_lcp[chunk]] - positions
            yield positions, self.common_prefix(
                np.append(prev_pos, positions[:-1]), positions, known_lcp, depth
            )
            prev_pos = positions[-1]

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring (next LMS symbol included) and the number of distinct ranks."""
        # LMS positions are never adjacent, so position // 2 is a unique index. The last LMS substring is always unique.
        lengths = spillable_zeros(
            (len(self.text) // 2 + 1,), self.number_type, self.memory_bytes
        )
        for chunk in self._parts(len(self.seeds) - 1):
            lengths[self.seeds[chunk] // 2] = (
                self.seeds[1:][chunk] - self.seeds[chunk] + 1
            )
        blocks = (self.seeds[chunk] for chunk in self._parts(len(self.seeds)))
        by_symbol = (lms[stable_argsort(self.text[lms])] for lms in blocks)
        num_distinct, prev_pos = 0, len(self.text)

        def rank_lms_substrings() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal num_distinct, prev_pos
            # Inducing from unsorted LMS suffixes sorts them by LMS substring. They arrive and are ranked in reverse.
            for keys, positions, _ in self._induce(
                ((lms, np.zeros_like(lms)) for lms in by_symbol), depth=0
            ):
                s_positions = positions[(keys & 1 == 0) & (positions > 0)]
                if len(
                    lms := s_positions[
                        self.text[s_positions - 1] > self.text[s_positions]
                    ]
                ):
                    prev_lms, lms_lengths = (
                        np.append(prev_pos, lms[:-1]),
                        lengths[lms // 2],
                    )
                    max_lcp = lms_lengths * (lms_lengths == lengths[prev_lms // 2])
                    lcp = self.common_prefix(
                        prev_lms, lms, np.zeros_like(lms_lengths), max_lcp
                    )
                    ranks = (
                        num_distinct
                        - 1
                        + np.cumsum((lcp < lms_lengths) | (lms_lengths == 0))
                    )
                    num_distinct, prev_pos = int(ranks[-1]) + 1, lms[-1]
                    yield lms, ranks

        ranks = self._values_by_key(rank_lms_substrings(), len(self.text))
        for chunk in self._parts(len(ranks)):
            ranks[chunk] = num_distinct - 1 - ranks[chunk]
        return ranks, num_distinct

    def _values_by_key(
        self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], key_limit: int
    ) -> np.ndarray:
        """Return the values ordered by key, using an external sort. Keys must be unique."""
        queue = BucketQueue(
            np.arange(0, key_limit + self.block + 1, self.block), self.memory_bytes
        )
        for keys, values in blocks:
            queue.push(
                np.stack([keys, values], dtype=self.number_type).take(
                    stable_argsort(keys), axis=1
                )
            )
        values = SpillBuffer(self.number_type, self.memory_bytes)
        while (block := queue.pop()) is not None:
            values.append(block[1])
        return values.finish()

    def _induce(
        self, lms_blocks: Iterable[tuple[np.ndarray, np.ndarray]], depth: int
    ) -> Iterator[np.ndarray]:
        """Induce all suffixes from the LMS suffixes and return them as blocks in descending order."""
        l_pass = _QueueSweep(self, depth, downward=False)
        # The last suffix is L-type and is induced by the empty suffix, which sorts first.
        l_pass.give(np.array([len(self.text) - 1]), np.zeros(1, int), as_induced=True)
        for positions, lcp in lms_blocks:
            l_pass.give(positions, lcp)
        l_positions = SpillBuffer(self.number_type, self.memory_bytes)
        l_lcp = SpillBuffer(np.uint8, self.memory_bytes)
        for keys, positions, lcp in l_pass.run():
            l_positions.append(positions[keys & 1 == 0])
            l_lcp.append(lcp[keys & 1 == 0])
        l_lcp.append(np.zeros(1))

        s_pass = _QueueSweep(self, depth, downward=True)
        positions = l_positions.finish()[::-1]
        lcp = l_lcp.finish()[::-1]
        for chunk in self._parts(len(positions)):
            s_pass.give(positions[chunk], lcp[chunk])
        return s_pass.run()


class _QueueSweep:
    """One induced-sorting pass over a queue. A descending pass is an ascending pass over the reversed alphabet."""

    def __init__(self, level: _RecursionLevel, depth: int, downward: bool):
        self._level = level
        self._depth = depth
        self._downward = downward
        sample = np.sort(self._keys_of(level.sample))
        keys, counts = np.unique(sample, return_counts=True)
        hot_keys = keys[counts >= _SAMPLES_PER_BUCKET // 4]
        bounds = [
            [0, 2 * level.alphabet],
            sample[::_SAMPLES_PER_BUCKET],
            hot_keys,
            hot_keys + 1,
            hot_keys + 2,
        ]
        self._queue = BucketQueue(
            np.unique(np.concatenate(bounds)).astype(level.number_type),
            level.memory_bytes,
        )

    def give(
        self, positions: np.ndarray, lcp: np.ndarray, as_induced: bool = False
    ) -> None:
        """Enqueue suffixes, which must already be sorted in the direction of the pass."""
        keys = self._keys_of(self._level.text[positions]) + (not as_induced)
        self._queue.push(
            np.stack([keys, positions, lcp], dtype=self._level.number_type)
        )

    def run(self) -> Iterator[np.ndarray]:
        """Yield blocks of the input and induced suffixes in pass order."""
        prev_tuple = np.full((3, 1), -2, self._level.number_type)
        while (popped := self._queue.pop()) is not None:
            block = (
                self._with_chains(popped)
                if self._queue.floor > popped[_KEY, 0]
                else popped
            )
            for start in range(0, block.shape[1], self._level.block):
                chunk = block[:, start : start + self._level.block]
                if self._depth:
                    self._close_seams(chunk, prev_tuple)
                self._push_predecessors(chunk)
                prev_tuple = chunk[:, -1:]
                yield chunk

    def _keys_of(self, symbols: np.ndarray) -> np.ndarray:
        keys = 2 * symbols.astype(self._level.number_type)
        return 2 * (self._level.alphabet - 1) - keys if self._downward else keys

    def _predecessors(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of each suffix's predecessor in the text, and a mask of those this pass induces."""
        predecessor_keys = self._keys_of(self._level.text.take(positions - 1))
        return predecessor_keys, (predecessor_keys >= keys) & (positions > 0)

    def _push_predecessors(self, block: np.ndarray) -> None:
        keys, is_induced = self._predecessors(block[_KEY], block[_POSITION])
        indices = np.flatnonzero(is_induced & (keys >= self._queue.floor))
        indices = indices[stable_argsort(keys[indices])]
        induced = np.zeros((3, len(indices)), block.dtype)
        induced[_KEY], induced[_POSITION] = keys[indices], block[_POSITION][indices] - 1
        if self._depth and len(
            pairs := np.flatnonzero(induced[_KEY, 1:] == induced[_KEY, :-1])
        ):
            min_lcp = _range_minima(
                block[_COMMON], indices[pairs] + 1, indices[1:][pairs] + 1
            )
            induced[_COMMON, 1:][pairs] = np.minimum(min_lcp, self._depth - 1) + 1
        self._queue.push(induced)

    def _close_seams(self, block: np.ndarray, prev_tuple: np.ndarray) -> None:
        """Fill in the LCP of adjacent suffixes that share a first symbol but were pushed separately."""
        keys, positions = np.concatenate(
            [prev_tuple[:_COMMON], block[:_COMMON]], axis=1
        )
        missing = np.flatnonzero(
            (block[_COMMON] == 0) & (keys[1:] >> 1 == keys[:-1] >> 1)
        )
        block[_COMMON, missing] = self._level.common_prefix(
            positions[missing],
            positions[missing + 1],
            np.ones_like(missing),
            self._depth,
        )

    def _with_chains(self, block: np.ndarray) -> np.ndarray:
        """Extend a popped bucket with the suffixes it transitively induces into itself.

        Within a key, these follow the popped suffixes, in the order of the parent suffixes that induced them. Pointer
        doubling over the parent links sorts even a long chain in a few iterations.
        """
        keys = [block[_KEY]]
        positions = [block[_POSITION]]
        parents = [np.arange(block.shape[1])]
        offset = 0
        while len(keys[-1]):
            predecessor_keys, is_induced = self._predecessors(keys[-1], positions[-1])
            indices = np.flatnonzero(
                is_induced & (predecessor_keys < self._queue.floor)
            )
            parents.append(offset + indices)
            offset += len(predecessor_keys)
            keys.append(predecessor_keys[indices])
            positions.append(positions[-1][indices] - 1)
        keys, positions, parents = map(np.concatenate, (keys, positions, parents))

        order = stable_argsort(keys)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        slots = np.flatnonzero(order >= block.shape[1])
        induced = order[slots]
        is_run_start = run_starts(keys[induced])
        while not is_run_start.all():
            ranks[induced] = np.maximum.accumulate(slots * is_run_start)
            rank_pairs = ranks[induced] * len(order) + ranks[parents[induced]]
            pair_order = np.argsort(rank_pairs)
            induced = induced[pair_order]
            is_run_start = run_starts(rank_pairs[pair_order])
            parents[induced] = parents[parents[induced]]
        order[slots] = induced
        lcp = np.append(block[_COMMON], np.zeros(len(slots), block.dtype))
        return np.stack([keys, positions, lcp]).take(order, axis=1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return min(values[start:end]) for each non-empty range, using a sparse table. Values must fit in a byte."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((levels.max() + 1, len(values)), np.uint8)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
