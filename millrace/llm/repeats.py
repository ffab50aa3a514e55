"""Exact substring deduplication across documents, using suffix arrays (based on Lee et al., 2022).

A corpus-wide suffix array does not fit on one machine, so texts are split into overlapping fragments and partitioned
by anchor, which sends identical windows to the same shard. Each task builds its shard's suffix array by external
induced sorting, making identical windows adjacent, and reports those that also occur under a smaller document id.

Two cases skip the shuffle and suffix sort: exact duplicates of a whole text, which are removed entirely, and fragments
whose anchor occurs in no other text, which are kept. Skewed anchors are partitioned by full window content instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    make_valid_utf8,
    size,
    sort_array,
)

from millrace.llm.anchors import split_into_fragments, find_shared_tags, anchors_to_tags
from millrace.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    segment_ids,
)
from millrace.llm.frames import (
    nest_columns,
    document_key,
    join_skewed_to_aggregate,
    estimate_num_partitions,
    text_bytes,
    unnest_columns,
    with_texts,
)
from millrace.llm.spill import SpillBuffer
from millrace.llm.suffix_sort import MEMORY_BYTES, build_suffix_array
from millrace.llm.texts import TextBatch, slices
from millrace.operators.frames import union_by_name
from millrace.sources.scratch import materialise

# An anchor that occurs in more texts than this is treated as skewed and split across partitions.
SKEW_THRESHOLD = 50_000

_KEY_COLUMNS = ["doc_id", "text_hash"]
_FRAGMENTS_PER_SHARD = 60_000
_CHUNK_SIZE = 32_768

# This byte never occurs in UTF-8. Placed between fragments, it breaks up single-symbol runs, which sort slowly.
_SEPARATOR = b"\xff"


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    skew_threshold: int = SKEW_THRESHOLD,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Remove every `length`-byte window that also occurs in a document with a smaller `doc_id`.

    Returns `docs` with `removed_spans` (start and end of each maximal removed span, as 0-based UTF-8 byte offsets),
    `kept_bytes` and `kept_text`, replacing any columns of the same name. In `kept_text`, a partially removed character
    becomes U+FFFD. Matches are computed on the original input and never cross document boundaries. `skew_threshold`
    and `memory_bytes` (the limit for each queue and array in a task) do not affect the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with a null id
    are kept intact and excluded from matching. Empty input produces an empty result.
    """
    if not 8 <= length <= 255:
        raise ValueError("length must be from 8 to 255 bytes")
    spans = materialise(
        _merge_spans(_find_duplicate_spans(docs, length, skew_threshold, memory_bytes)),
        "spans",
    )
    kept_segments_sql = """zip_with(
        concat(array(0), removed_spans.end), concat(removed_spans.start, array(length(text))),
        (start, stop) -> string(substring(text, start + 1, stop - start)))"""
    deduplicated = (
        nest_columns(docs, *document_key())
        .join(spans, _KEY_COLUMNS, "left")
        .withColumns(
            {
                "text": text_bytes("row.text"),
                "removed_spans": coalesce("spans", array()),
            }
        )
        .withColumn("kept_bytes", expr(f"binary(array_join({kept_segments_sql}, ''))"))
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )
    return unnest_columns(deduplicated, "removed_spans", "kept_bytes", "kept_text")


def _find_duplicate_spans(
    docs: DataFrame, length: int, skew_threshold: int, memory_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (doc_id, text_hash, start, end) that cover all bytes to remove."""
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    texts = texts.filter(f"doc_id IS NOT NULL AND length(text) >= {length}")
    doc_spans = texts.selectExpr(
        *_KEY_COLUMNS,
        "0 AS start",
        "length(text) AS end",
        "unhex(sha2(text, 256)) AS content",
    )
    originals, exact_duplicates = _split_first_and_duplicates(
        materialise(doc_spans.distinct(), "texts")
    )

    total_bytes = originals.agg(F.sum("end")).first()[0] or 0
    tags = find_shared_tags(texts.select("text_hash", "text"), length, total_bytes)
    tagged = materialise(
        originals.select(*_KEY_COLUMNS).join(tags, "text_hash"), "tags"
    )
    fragments = with_texts(tagged, docs).mapInArrow(
        partial(_extract_fragments, length=length),
        "doc_id bigint, text_hash bigint, start int, tag int, content binary",
    )

    span_dfs = [exact_duplicates]
    skewed_tags = (
        tagged.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .count()
        .filter(col("count") > skew_threshold)
    )
    if not (skewed_tags := materialise(skewed_tags, "crowded")).isEmpty():
        fragments = materialise(fragments.join(skewed_tags, "tag", "left"), "fragments")
        span_dfs += _find_skewed_duplicates(
            fragments.filter("count IS NOT NULL"), length
        )
        fragments = fragments.filter("count IS NULL").drop("count")

    num_shards = estimate_num_partitions(
        docs.sparkSession,
        tagged.agg(F.sum(size("tags"))).first()[0] or 0,
        _FRAGMENTS_PER_SHARD,
    )
    find_duplicates = partial(
        _find_shard_duplicates, length=length, memory_bytes=memory_bytes
    )
    sharded = fragments.repartition(num_shards, "tag").sortWithinPartitions("tag")
    return union_by_name(
        sharded.mapInArrow(
            find_duplicates, "doc_id bigint, text_hash bigint, start int, end int"
        ),
        *span_dfs,
    )


def _split_first_and_duplicates(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split spans into first occurrences (the smallest `doc_id` for each `content`) and duplicates."""
    first_ids = spans.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    joined = join_skewed_to_aggregate(spans, first_ids, "content")
    duplicates = joined.filter("doc_id > first_id").select(
        *_KEY_COLUMNS, "start", "end"
    )
    return joined.filter("doc_id = first_id").drop("first_id"), duplicates


def _find_skewed_duplicates(fragments: DataFrame, length: int) -> list[DataFrame]:
    """Find duplicate spans for skewed tags, deduplicating fragments first so fewer are exploded into windows."""
    originals, duplicate_fragments = _split_first_and_duplicates(
        fragments.withColumn("end", expr("start + length(content)"))
    )
    windows = originals.withColumn(
        "skip", expr(f"explode(sequence(0, length(content) - {length}))")
    ).selectExpr(
        *_KEY_COLUMNS,
        "start + skip AS start",
        f"start + skip + {length} AS end",
        f"substring(content, skip + 1, {length}) AS content",
    )
    return [
        duplicate_fragments,
        _split_first_and_duplicates(materialise(windows, "windows"))[1],
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document by sorting starts and ends separately and splitting at gaps."""
    endpoints = spans.groupBy(*_KEY_COLUMNS).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    merged_spans_sql = """zip_with(
        filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
        filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)),
        (start, stop) -> struct(start AS start, stop AS end))"""
    return endpoints.select(*_KEY_COLUMNS, expr(merged_spans_sql).alias("spans"))


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch["text"]):
            fragments = split_into_fragments(texts, length)
            tags = batch["tags"][rows]
            tag_rows = np.repeat(np.arange(len(texts)), tags.value_lengths())
            shared_keys = pa.array((tag_rows << 32) + tags.flatten().to_numpy())
            shared_indices = np.flatnonzero(
                pc.is_in(
                    (fragments.rows << 32) + anchors_to_tags(fragments.anchors),
                    shared_keys,
                )
            )
            for chunk in np.split(
                shared_indices, range(_CHUNK_SIZE, len(shared_indices), _CHUNK_SIZE)
            ):
                doc_rows, starts, sizes = (
                    fragments.rows[chunk],
                    fragments.starts[chunk],
                    fragments.windows[chunk] + length - 1,
                )
                contents = TextBatch(
                    texts.codes[concat_ranges(starts, sizes)].tobytes(),
                    lengths_to_bounds(sizes),
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][rows].take(doc_rows)
                            for name in _KEY_COLUMNS
                        },
                        "start": (starts - texts.bounds[doc_rows]).astype(np.int32),
                        "tag": anchors_to_tags(fragments.anchors[chunk]),
                        "content": contents.to_arrow().cast(pa.binary()),
                    }
                )


def _find_shard_duplicates(
    batches: Iterable[pa.RecordBatch], length: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    shard = _FragmentShard(batches, length, memory_bytes)
    shard.spread_first_holders(*build_suffix_array(shard.text, length, memory_bytes))
    return shard.repeated_stretches()


class _FragmentShard:
    """A partition's distinct fragments, sorted by tag, with the smallest known `doc_id` for each window.

    Fragments are concatenated into `text`. A fragment with a unique tag cannot match another and is omitted.
    """

    def __init__(
        self, batches: Iterable[pa.RecordBatch], length: int, memory_bytes: int
    ):
        text = SpillBuffer(np.uint8, memory_bytes)
        window_offsets, min_doc_ids, occurrences = (
            SpillBuffer(np.int64, memory_bytes) for _ in range(3)
        )
        for batch in filter(len, batches):
            encoded = batch["content"].cast(pa.binary()).dictionary_encode()
            fragment_ids = encoded.indices.to_numpy()
            distinct = TextBatch.of(
                pc.binary_join_element_wise(encoded.dictionary, b"", _SEPARATOR)
            )
            starts = distinct.bounds[:-1]
            sizes = np.diff(distinct.bounds)
            first_ids, tags = np.full((2, len(distinct)), np.iinfo(np.int64).max)
            np.minimum.at(first_ids, fragment_ids, batch["doc_id"].to_numpy())
            tags[fragment_ids] = batch["tag"].to_numpy()
            # Always keep the first and last tags, which may have more fragments in adjacent batches.
            same_tag = np.concatenate([[True], tags[1:] == tags[:-1], [True]])
            is_candidate = same_tag[:-1] | same_tag[1:]

            byte_indices = concat_ranges(starts[is_candidate], sizes[is_candidate])
            is_window_start = (
                concat_ranges(length - sizes[is_candidate], sizes[is_candidate]) < 0
            )
            text.append(distinct.codes[byte_indices])
            window_offsets.append(
                np.where(is_window_start, min_doc_ids.length + byte_indices, -1)
            )
            offsets = min_doc_ids.length + starts[fragment_ids]
            window_counts = sizes[fragment_ids] - length
            occurrences.append(
                np.column_stack(
                    [
                        batch["doc_id"],
                        batch["text_hash"],
                        batch["start"],
                        offsets,
                        window_counts,
                    ]
                )
            )
            min_doc_ids.append(np.repeat(first_ids, sizes))
        self._length = length
        self.text = text.finish()
        self._window_places = window_offsets.finish()
        self._holders = min_doc_ids.finish()
        self._uses = occurrences.finish().reshape(-1, 5)

    def spread_first_holders(self, suffix_array: np.ndarray, lcp: np.ndarray) -> None:
        """Propagate the smallest `doc_id` across adjacent suffixes whose longest common prefix covers a full window."""
        start = 0
        while start < len(suffix_array):
            end = start + _CHUNK_SIZE
            while end < len(suffix_array) and lcp[end] == self._length:
                end += 1
            offsets = self._window_places[suffix_array[start:end]]
            window_indices = np.flatnonzero(offsets >= 0)
            offsets = offsets[window_indices]
            bounds = run_bounds(
                np.cumsum(lcp[start:end] < self._length)[window_indices]
            )
            self._holders[offsets] = np.repeat(
                np.minimum.reduceat(self._holders[offsets], bounds[:-1]),
                np.diff(bounds),
            )
            start = end

    def repeated_stretches(self) -> Iterator[pa.RecordBatch]:
        for chunk_start in range(0, len(self._uses), _CHUNK_SIZE):
            doc_ids, text_hashes, starts, offsets, window_counts = self._uses[
                chunk_start : chunk_start + _CHUNK_SIZE
            ].T
            window_rows = segment_ids(lengths_to_bounds(window_counts))
            window_offsets = concat_ranges(offsets, window_counts)
            duplicates = np.flatnonzero(
                self._holders[window_offsets] < doc_ids[window_rows]
            )
            runs = run_bounds(
                window_rows[duplicates], duplicates - np.arange(len(duplicates))
            )
            run_starts = duplicates[runs[:-1]]
            span_rows = window_rows[run_starts]
            start = starts[span_rows] + window_offsets[run_starts] - offsets[span_rows]
            end = start + np.diff(runs) + self._length - 1
            columns = [
                doc_ids[span_rows],
                text_hashes[span_rows],
                start.astype(np.int32),
                end.astype(np.int32),
            ]
            yield pa.record_batch(columns, names=[*_KEY_COLUMNS, "start", "end"])
