"""Tests for Karmarkar-Karp differencing against a reference implementation, and for sequence packing round trips."""

from __future__ import annotations

import os
import tracemalloc
from collections import defaultdict
from pathlib import Path
from random import Random
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from millrace.llm import packing
from millrace.llm.differencing import balance_windows, pack_windows
from millrace.llm.packing import pack, explode_pieces
from millrace.llm.queries import packed_pieces
from millrace.llm.texts import TextBatch, WordSpans
from millrace.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import find_plan_nodes, collect_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def reference_karmarkar_karp(sizes, n_windows):
    partitions = [[0] * (n_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(
            sorted(a + b for a, b in zip(left, reversed(right), strict=True))
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("count", [1, 2, 5, 13, 60])
def test_window_loads_match_reference_karmarkar_karp(count):
    sizes = Random(count).sample(range(1, 10**12), 40)
    windows = balance_windows(sizes, count)
    assert sorted(load for load, _ in windows) == reference_karmarkar_karp(sizes, count)
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


def test_adds_windows_before_splitting_items():
    assert sorted(map(len, pack_windows([6, 6, 6], capacity=10, spare_room=12))) == [
        1,
        1,
        1,
    ]
    assert len(pack_windows([6, 6, 6], capacity=10, spare_room=11)) == 2


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=60), st.integers(0, 60))
def test_packs_each_item_once_within_capacity_and_padding_budget(sizes, padding_budget):
    windows = pack_windows(sizes, 30, padding_budget)
    packed_positions = sorted(
        (item, start + offset)
        for item, start, length in sum(windows, [])
        for offset in range(length)
    )
    assert packed_positions == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]
    assert all(sum(part.length for part in window) <= 30 for window in windows)
    assert 30 * len(windows) - sum(sizes) <= max(padding_budget, 29)


@pytest.mark.parametrize(
    "vocabulary, remembered_bytes",
    [
        ("byte_bpe_50k.json", 10**9),
        ("byte_bpe_50k.json", 20_000),
        ("word_bpe_49k.json", 0),
    ],
)
def test_per_word_tokenization_matches_full_text_tokenization(
    vocabulary, remembered_bytes
):
    rng = Random(0)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    fragments = [
        *"    \n\t\xa0\x85 　\x1caé漢1.,!:'\r×",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)
    ]
    batches = [
        [""],
        [],
        *(texts[start : start + 50] for start in range(0, len(texts), 50)),
        texts[-50:],
        [""],
    ]
    encoder, texts = Encoder(tokenizer_json, remembered_bytes), sum(batches, [])
    actual = [
        ids
        for batch in batches
        for ids in encoder.encode(TextBatch.of(pa.array(batch, pa.string())))
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_word_hash_collisions_do_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(
        WordSpans,
        "hashes",
        lambda words: ~((words.ends - words.starts) % 3).astype(np.uint64),
    )
    encoder = Encoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    for text in (generate_prose(Random(i % 3), 200) for i in range(6)):
        (ids,) = encoder.encode(TextBatch.of(pa.array([text])))
        assert ids.tolist() == ids_of(text)[:-1].tolist()


def test_packs_large_batch_with_bounded_memory(spark, ids_of):
    text = generate_prose(Random(2), 800)
    batch = pa.record_batch({"doc_id": range(3_000), "text": [text] * 3_000})
    tokenizer_broadcast = SimpleNamespace(
        value=Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    schema = to_arrow_schema(
        pack(make_corpus_df(spark, [text])).drop("sequence_id").schema
    )
    tracemalloc.start()
    try:
        packed_batches = packing._pack_partition(
            [batch],
            tokenizer_broadcast,
            packing._SequenceFormat(1024, 0, 0, 0.01, schema),
        )
        n_tokens = sum(
            sum(sequences["n_tokens"].to_pylist()) for sequences in packed_batches
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_tokens == len(batch) * len(ids_of(text))
    assert peak_bytes < 40 * 1024**2


def test_packing_round_trips_edge_case_long_and_duplicate_documents(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(Random(1), 150_000),
        " a" * 63,
        "twice",
        "twice",
    ]
    doc_ids = [*range(len(texts) - 2), None, None]
    unpacked = defaultdict(list)
    for row in pack(
        with_conflicting_columns(make_corpus_df(spark, texts, doc_ids)),
        length=64,
        pad_id=7,
    ).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [7] * (64 - row.n_tokens)
        for piece in row.pieces:
            unpacked[piece.doc_id] += enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
    for doc_id, text in zip(doc_ids, texts, strict=True):
        assert sorted(unpacked[doc_id]) == sorted(
            [*enumerate(ids_of(text).tolist())] * doc_ids.count(doc_id)
        )


def test_packs_full_sample_corpus_with_little_padding_and_no_shuffle(
    spark, medium_dir, ids_of, plan_of
):
    result_df = packed_pieces(spark, medium_dir)
    pieces = result_df.toPandas()
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    tokens_by_doc = dict(zip(docs.doc_id, map(ids_of, docs.text), strict=True))
    for piece in pieces.itertuples():
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            crc32(tokens[piece.start : piece.start + piece.length]),
            len(tokens),
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(offset_col)
        assert ordered[offset_col].equals(
            ordered.groupby(group_col).length.cumsum() - ordered.length
        )
    token_counts = pieces.groupby("sequence_id").length.sum()
    assert (
        token_counts.sum() == sum(map(len, tokens_by_doc.values()))
        and token_counts.max() <= 1024
        and token_counts.mean() > 0.99 * 1024
    )
    assert not find_plan_nodes(plan_of(result_df), "Exchange")


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = make_corpus_df(
        spark, [generate_prose(Random(i), 5 + i) for i in range(50)]
    ).coalesce(1)
    assert collect_sorted_tuples(explode_pieces(pack(docs))) == collect_sorted_tuples(
        explode_pieces(pack(docs.sortWithinPartitions("text").limit(50)))
    )
