"""Minimizer-based anchors: partition keys shared by identical text windows and by most adjacent windows.

A window's anchor is the minimum hash of its k-mers (a minimizer; Roberts et al., 2004). A fragment is a run of windows
with the same anchor. Partitioning fragments by anchor splits a text across shards while co-locating identical windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from millrace.llm.arrays import (
    to_list_array,
    mix,
    make_hash_multipliers,
    concat_ranges,
    run_bounds,
    run_starts,
    stable_argsort,
    rebatch_by_key,
)
from millrace.llm.frames import estimate_num_partitions
from millrace.llm.texts import TextBatch, slices

_ANCHORS_PER_BUCKET = 500_000
_SLICES_PER_BATCH = 16


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, start offset in the batch data, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def split_into_fragments(texts: TextBatch, length: int) -> Fragments:
    """Split texts into fragments that cover each `length`-byte window exactly once. `length` must be at least 8."""
    window_ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    minimizers = _compute_minimizers(texts, length)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[: len(minimizers)][1:] = minimizers[1:] != minimizers[:-1]
    is_boundary[texts.bounds] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds, texts.bounds))
    )
    starts, ends = bounds[:-1], bounds[1:]

    # Periodic text has one anchor regardless of its length, so long runs are split into mostly identical fragments.
    counts = np.where(starts < window_ends[rows], -((starts - ends) // length), 0)
    starts = np.repeat(starts, counts) + length * concat_ranges(0, counts)
    window_counts = np.minimum(np.repeat(ends, counts) - starts, length)
    return Fragments(
        np.repeat(rows, counts), starts, window_counts, mix(minimizers[starts])
    )


def anchors_to_tags(anchors: np.ndarray) -> np.ndarray:
    """Truncate anchors to 32-bit tags. Collisions only cause extra text to be sorted and do not affect the result."""
    return anchors.astype(np.int32)


def find_shared_tags(texts_df: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Return the `tags` of anchors shared with another text, per `text_hash` in `texts_df` (text_hash, text).

    Anchors are shuffled in arrays, at 12 bytes per anchor, into enough buckets that each fits in task memory.
    Bucket assignment also depends on the other texts in a batch, so the input is sorted to make retries deterministic.
    """
    estimated_anchors = 2 * total_bytes / (length - _anchor_length(length) + 2)
    num_partitions = estimate_num_partitions(
        texts_df.sparkSession, estimated_anchors, _ANCHORS_PER_BUCKET
    )
    assign_buckets = partial(
        _bucket_anchors,
        length=length,
        buckets=max(num_partitions, ceil(estimated_anchors / _ANCHORS_PER_BUCKET)),
    )
    return (
        texts_df.sortWithinPartitions("text_hash")
        .mapInArrow(
            assign_buckets, "bucket int, tags array<int>, holders array<bigint>"
        )
        .repartitionById(num_partitions, col("bucket"))
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_shared_anchors, "text_hash bigint, tag int")
        .groupBy("text_hash")
        .agg(collect_set("tag").alias("tags"))
    )


def _anchor_length(length: int) -> int:
    """Return the k-mer size. Shorter k-mers give longer fragments but more chance matches."""
    return max(8, length * 27 // 50)


def _compute_minimizers(texts: TextBatch, length: int) -> np.ndarray:
    kmer_size = _anchor_length(length)
    if len(texts.data) < length:
        return np.zeros(0, np.uint64)
    offsets = [*range(0, kmer_size - 8, 8), kmer_size - 8]
    premultiplier, *multipliers = make_hash_multipliers(len(offsets) + 1, seed=0)
    octet_hashes = texts.octets() * premultiplier
    octet_hashes ^= octet_hashes >> 32
    hashes = np.zeros(len(octet_hashes) - kmer_size + 1, np.uint64)
    for offset, multiplier in zip(offsets, multipliers, strict=True):
        hashes += octet_hashes[offset : offset + len(hashes)] * multiplier
    span, kmers_per_window = 1, length - kmer_size + 1
    while span < kmers_per_window:
        step = min(span, kmers_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _bucket_anchors(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    def iter_anchor_slices() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            distinct_batch = batch.filter(run_starts(batch["text_hash"].to_numpy()))
            for rows, texts in slices(distinct_batch["text"]):
                fragments = split_into_fragments(texts, length)
                yield fragments.anchors, distinct_batch["text_hash"][rows].to_numpy()[
                    fragments.rows
                ]

    anchor_slices = iter_anchor_slices()
    while chunk := list(islice(anchor_slices, _SLICES_PER_BATCH)):
        anchors, text_hashes, group_bounds, shared_idx = _group_by_anchor(
            *map(np.concatenate, zip(*chunk, strict=True))
        )
        # Send only one text per anchor to its primary bucket. Texts that share an anchor within this chunk also go
        # to a common salted bucket and are matched there. This keeps frequent anchors from skewing any bucket.
        first_idx = group_bounds[:-1]
        salts = np.repeat(text_hashes[first_idx], np.diff(group_bounds))[
            shared_idx
        ].view(np.uint64)
        bucket_ids = (
            np.append(anchors[first_idx], mix(anchors[shared_idx] + salts)) >> 32
        ) % buckets
        order = stable_argsort(bucket_ids)
        entry_idx = np.append(first_idx, shared_idx)[order]
        bounds = run_bounds(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
                "tags": to_list_array(anchors_to_tags(anchors[entry_idx]), bounds),
                "holders": to_list_array(text_hashes[entry_idx], bounds),
            }
        )


def _find_shared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = np.repeat(
            batch["bucket"].to_numpy().astype(np.int64), batch["tags"].value_lengths()
        )
        anchors = (buckets << 32) + batch["tags"].flatten().to_numpy()
        anchors, text_hashes, _, shared_idx = _group_by_anchor(
            anchors, batch["holders"].flatten().to_numpy()
        )
        yield pa.record_batch(
            {
                "text_hash": text_hashes[shared_idx],
                "tag": anchors_to_tags(anchors[shared_idx]),
            }
        )


def _group_by_anchor(
    anchors: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return both arrays sorted by anchor, the group bounds, and the indices of anchors found in multiple texts."""
    order = np.argsort(anchors)
    anchors = anchors[order]
    text_hashes = text_hashes[order]
    bounds = run_bounds(anchors)
    is_shared = np.minimum.reduceat(text_hashes, bounds[:-1]) != np.maximum.reduceat(
        text_hashes, bounds[:-1]
    )
    return (
        anchors,
        text_hashes,
        bounds,
        np.flatnonzero(np.repeat(is_shared, np.diff(bounds))),
    )
