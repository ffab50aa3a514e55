"""Tests for suffix arrays against a naive sort, and for duplicate span removal against a brute-force sliding window."""

from __future__ import annotations

import tracemalloc
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import spill
from millrace.llm.queries import repeated_passages
from millrace.llm.repeats import remove_duplicate_spans
from millrace.llm.suffix_sort import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def brute_force_remove_repeats(texts, length=50):
    """Yield each text's removed spans and remaining bytes after dropping windows seen in earlier texts."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        is_removed = np.zeros(len(data), bool)
        for start in (start for start, window in enumerate(windows) if window in seen):
            is_removed[start : start + length] = True
        seen.update(windows)
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [{"start": start, "end": end} for start, end in spans], np.frombuffer(
            data, np.uint8
        )[~is_removed].tobytes()


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    st.one_of(
        st.binary(max_size=150),
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes),
    ),
    st.integers(1, 4),
    st.sampled_from([1, 6, 255]),
    st.sampled_from([700, 10**6]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    pattern, n_repeats, max_lcp, memory_bytes
):
    text = pattern * n_repeats
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), max_lcp, memory_bytes
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array.tolist() == expected
    assert lcp[1:].tolist() == [
        min(max_lcp, len(commonprefix([text[i:], text[j:]])))
        for i, j in pairwise(expected)
    ]


def test_suffix_sort_bounds_peak_memory_when_text_exceeds_budget():
    rng, memory_budget = Random(0), 200_000
    passage = generate_prose(rng, 20_000)
    text = " ".join(apply_random_edits(rng, passage, 2_000) for _ in range(8)).encode()
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), 50, memory_budget
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_array.nbytes > 15 * memory_budget and peak_bytes < suffix_array.nbytes
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
    for rank in range(1, len(text), 97):
        previous, current = (
            text[start : start + 2_000] for start in suffix_array[rank - 1 : rank + 1]
        )
        assert previous <= current and lcp[rank] == min(
            50, len(commonprefix([previous, current]))
        )


def test_bucket_queue_preserves_order_when_spilling_to_disk(monkeypatch):
    monkeypatch.setattr(
        spill, "_spill_file", spill_file := Mock(wraps=spill._spill_file)
    )
    queue = spill.BucketQueue(np.array([0, 1, 5, 9]), memory_bytes=500)
    pushed = []
    for batch_id in range(20):
        keys = np.sort(np.random.default_rng(batch_id).integers(9, size=10))
        pushed += [(key, batch_id) for key in keys]
        queue.push(np.stack([keys, np.full(10, batch_id)]))
    popped = []
    while (block := queue.pop()) is not None:
        popped += map(tuple, block.T)
    assert popped == sorted(pushed) and spill_file.called


@pytest.mark.parametrize(
    ("length", "crowd", "memory_bytes"),
    [(50, 1_000, 10**7), (50, 3, 30_000), (9, 20, 10**7)],
)
def test_duplicate_span_removal_matches_brute_force(spark, length, crowd, memory_bytes):
    rng = Random(1)
    base = generate_prose(rng, 200)
    passage = "é" + generate_prose(rng, 30) + "è"
    texts = [
        apply_random_edits(rng, base, n_edits) for n_edits in (0, 0, 1, 5, 20, 60)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        generate_prose(rng, 20) + passage + generate_prose(rng, rng.randrange(20))
        for _ in range(30)
    ]
    texts += [base[:size] for size in (49, 49, 50, 51)]
    texts += ["x" * 51, "ab" * 400, "ba" * 30 + "x" * 60, f"©{passage[1:-1]}é"]
    rng.shuffle(texts)
    result = (
        remove_duplicate_spans(
            make_corpus_df(spark, texts), length, crowd, memory_bytes
        )
        .orderBy("doc_id")
        .toArrow()
    )
    actual = zip(
        result["removed_spans"].to_pylist(),
        result["kept_bytes"].to_pylist(),
        strict=True,
    )
    assert list(actual) == list(brute_force_remove_repeats(texts, length))
    assert result["kept_text"].to_pylist() == [
        data.decode(errors="replace") for data in result["kept_bytes"].to_pylist()
    ]


def test_repeated_passages_match_brute_force_on_sample_corpus(spark, medium_dir):
    docs = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"],
            docs["text"],
            brute_force_remove_repeats(docs["text"]),
            strict=True,
        )
    ]
    assert collect_sorted_tuples(repeated_passages(spark, medium_dir)) == expected


def test_handles_long_texts_duplicate_and_null_ids_and_conflicting_columns(spark):
    text = generate_prose(Random(2), 20)
    long_text = generate_prose(Random(3), 150_000)
    docs = make_corpus_df(
        spark,
        [text, text, text, f"{text}!", long_text, f"{long_text[-70:]}?"],
        [None, -5, -5, 2**63 - 1, 1, 2],
    )
    result_df = remove_duplicate_spans(with_conflicting_columns(docs))
    expected = [
        (None, text),
        (-5, text),
        (-5, text),
        (1, long_text),
        (2, "?"),
        (2**63 - 1, "!"),
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "kept_text") == expected
    assert_input_columns_preserved(result_df, "kept_text")
