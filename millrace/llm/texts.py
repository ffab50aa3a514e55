"""Text batches stored in one contiguous UTF-8 buffer, for vectorized word splitting and comparison."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.arrays import (
    lengths_to_bounds,
    mix,
    concat_ranges,
    run_bounds,
    segment_ids,
    segment_sums,
)
from millrace.llm.frames import text_bytes

# Tasks process this much text at a time so that their arrays fit in the CPU cache, regardless of Spark's batch size.
SLICE_BYTES = 512 * 1024

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches a regex character class and 0 otherwise."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one buffer, where text i is data[bounds[i]:bounds[i + 1]]."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a batch from a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased and all other bytes unchanged."""
        return TextBatch(self.data.lower(), self.bounds)

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 that starts at each byte offset."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def words(self, word_class: bytes = NON_WHITESPACE) -> WordSpans:
        """Split into words: maximal runs of the bytes in a `byte_class` that never cross a text boundary."""
        in_word = np.frombuffer(self.data.translate(word_class), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Word offsets in a batch: word j is texts.data[starts[j]:ends[j]], and text i has words bounds[i]:bounds[i + 1]."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return segment_ids(self.bounds)

    def to_arrow(self) -> pa.Array:
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        return (
            TextBatch(self.texts.data, offsets)
            .to_arrow()
            .take(np.arange(1, 2 * len(self), 2))
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_indices = concat_ranges(0, chunk_counts)
        starts = np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        remaining_bytes = np.repeat(self.ends, chunk_counts) - starts
        chunks = (
            self.texts.octets()[starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return segment_sums(
            mix(mix(chunks) + remaining_bytes.view(np.uint64)),
            lengths_to_bounds(chunk_counts),
        )


def slices(
    column: pa.Array, size_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, batch) pairs of about `size_bytes` from a binary column, without splitting any text."""
    starts = lengths_to_bounds(pc.binary_length(column).to_numpy())[:-1]
    for start_row, end_row in pairwise(run_bounds(starts // size_bytes).tolist()):
        yield slice(start_row, end_row), TextBatch.of(column[start_row:end_row])


def release_freed_memory() -> None:
    """Release unused memory pool space to the OS. A Python worker outlives its task and would hold it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    batch_fn: Callable[[TextBatch], Mapping[str, Any]], schema: str
) -> Column:
    """Compute a struct column from `text`, treating null as empty. `batch_fn` returns one array per field."""
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for _, texts in slices(column):
            result = batch_fn(texts)
            fields = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(fields, type=arrow_type))
        release_freed_memory()
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each filter on its result.
    return arrow_udf(process_texts, spark_type).asNondeterministic()(text_bytes())
