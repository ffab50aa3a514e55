"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Each document is first split into as many full sequences as possible. The remainders are then bin-packed into evenly
filled windows, a few thousand documents at a time (see `differencing`). A buffer of that size needs no more padding
than packing the whole corpus would, so each task packs its own partition and no text or tokens are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.differencing import ItemSlice, pack_windows
from millrace.llm.frames import text_or_empty
from millrace.llm.texts import release_freed_memory, slices
from millrace.llm.tokens import Encoder, default_tokenizer_path

_TOKEN_DTYPE = np.dtype("<u4")
_SCHEMA = """
    n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""

# Splitting text into words uses about 10x the input size in memory, so keep batches small.
_TOKENIZE_BATCH_BYTES = 1024**2

_SEQUENCES_PER_BATCH = 256

# Flush the document buffer when it reaches either limit, to bound task memory.
_BUFFER_DOCUMENTS = 4096
_BUFFER_TOKENS = 2 * 1024**2

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class _SequenceFormat:
    length: int
    end_id: int
    pad_id: int
    most_padding: float
    schema: pa.Schema


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 1024,
    eos_id: int = 0,
    pad_id: int = 0,
    max_padding_ratio: float = 0.01,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    Each document is encoded as its full `text` followed by `eos_id`, and every token belongs to exactly one piece.
    `ids` holds little-endian uint32 token ids, padded to `length`. A document's remainder is split further only to keep
    padding within `max_padding_ratio` of the token count, excluding the padding needed to round a buffer up to whole
    sequences. The tokenizer file defaults to the one in TOKENIZER_DIR. Special tokens that appear literally in the
    text are encoded as their special token ids.

    Sequence ids are unique but not consecutive, and depend on how `docs` is partitioned. Each partition is sorted
    first, so task retries produce the same sequences. Null text is treated as empty and yields only `eos_id`. Rows
    with a duplicate or null `doc_id` are all packed. Other columns are ignored; empty input returns no sequences.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    shape = _SequenceFormat(
        length,
        eos_id,
        pad_id,
        max_padding_ratio,
        to_arrow_schema(StructType.fromDDL(_SCHEMA)),
    )
    return (
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        .sortWithinPartitions(xxhash64("doc_id"), "text")
        .mapInArrow(
            partial(_pack_partition, definition=broadcast_definition, shape=shape),
            _SCHEMA,
        )
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its `ids` and its token offsets in the document (`start`) and sequence (`offset`)."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    piece_token_ids = expr(
        f"substring(ids, int({_TOKEN_DTYPE.itemsize} * offset + 1), int({_TOKEN_DTYPE.itemsize} * length))"
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_token_ids.alias("ids"),
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, shape: _SequenceFormat
) -> Iterator[pa.RecordBatch]:
    buffer: list[_Document] = []
    n_tokens = 0
    for doc_id, token_ids in _tokenize_batches(batches, definition):
        buffer.append((doc_id, np.append(token_ids, shape.end_id).astype(_TOKEN_DTYPE)))
        n_tokens += len(token_ids) + 1
        if len(buffer) >= _BUFFER_DOCUMENTS or n_tokens >= _BUFFER_TOKENS:
            yield from _pack_buffer(buffer, shape)
            buffer, n_tokens = [], 0
    if buffer:
        yield from _pack_buffer(buffer, shape)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: Broadcast
) -> Iterator[_Document]:
    # Spark allocates one core per task, so stop the tokenizer from starting a thread for every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        for row_slice, texts in slices(batch["text"], _TOKENIZE_BATCH_BYTES):
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                encoder.encode(texts),
                strict=True,
            )
            # The encoder's arrays keep growing, so they cannot reuse the memory blocks they freed earlier.
            release_freed_memory()


def _pack_buffer(
    buffer: list[_Document], shape: _SequenceFormat
) -> Iterator[pa.RecordBatch]:
    sizes = [len(token_ids) for _, token_ids in buffer]
    length = shape.length
    full_windows = [
        [ItemSlice(i, start, length)]
        for i, size in enumerate(sizes)
        for start in range(0, size - length + 1, length)
    ]
    remainders = [
        ItemSlice(i, size - size % length, size % length)
        for i, size in enumerate(sizes)
        if size % length
    ]
    packed_windows = [
        [
            ItemSlice(remainders[i].item, remainders[i].start + start, count)
            for i, start, count in window
        ]
        for window in pack_windows(
            [remainder.length for remainder in remainders],
            length,
            int(shape.most_padding * sum(sizes)),
        )
    ]
    sequences = (
        _build_sequence(doc_slices, buffer, shape)
        for doc_slices in full_windows + packed_windows
    )
    while batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, shape.schema)


def _build_sequence(
    doc_slices: list[ItemSlice], buffer: list[_Document], shape: _SequenceFormat
) -> dict[str, object]:
    window = np.full(shape.length, shape.pad_id, _TOKEN_DTYPE)
    pieces, offset = [], 0
    for doc_index, start, length in doc_slices:
        doc_id, token_ids = buffer[doc_index]
        window[offset : offset + length] = token_ids[start : start + length]
        pieces.append((doc_id, start, length, len(token_ids), offset))
        offset += length
    return {"n_tokens": offset, "ids": window.tobytes(), "pieces": pieces}
