"""Arrays and a priority queue that spill to disk when they exceed a task's memory limit.

Spills go to anonymous temporary files in Spark's local directories. The files are private to the task and deleted when
it ends, so retrying the task recovers anything lost in a node failure.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections import deque
from math import prod
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from millrace.llm.arrays import stable_argsort


def _spill_file() -> BinaryIO:
    local_dirs = [
        path
        for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        if os.path.isdir(path)
    ]
    return tempfile.TemporaryFile(
        dir=local_dirs[os.getpid() % len(local_dirs)] if local_dirs else None
    )


def _mmap_array(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    with file:
        file.flush()
        return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


def spillable_zeros(
    shape: tuple[int, ...], dtype: DTypeLike, memory_bytes: int
) -> np.ndarray:
    """Return a zero-filled array, backed by a memory-mapped file if it exceeds `memory_bytes`."""
    size_bytes = prod(shape) * np.dtype(dtype).itemsize
    if size_bytes <= memory_bytes:
        return np.zeros(shape, dtype)
    file = _spill_file()
    file.truncate(size_bytes)
    return _mmap_array(file, dtype).reshape(shape)


class SpillBuffer:
    """An append-only 1-D array that spills to disk when it exceeds `memory_bytes`."""

    def __init__(self, dtype: DTypeLike, memory_bytes: int):
        self._dtype = dtype
        self._memory_bytes = memory_bytes
        self._buffer = bytearray()
        self._file: BinaryIO | None = None
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        self._buffer += values.astype(self._dtype, copy=False).tobytes()
        self.length += values.size
        if len(self._buffer) > self._memory_bytes:
            self._file = self._file or _spill_file()
            self._file.write(self._buffer)
            self._buffer = bytearray()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._buffer, self._dtype)
        self._file.write(self._buffer)
        return _mmap_array(self._file, self._dtype)


class BucketQueue:
    """A disk-backed, stable priority queue of tuples, which are pushed and popped in blocks.

    A block has one column per tuple, with the keys in its first row. Bucket i covers the key range
    [edges[i], edges[i + 1]). A single-key bucket may grow to any size, but a multi-key bucket must fit in memory. The
    queue is monotone: after a pop, no key below `floor` may be pushed.
    """

    def __init__(self, edges: np.ndarray, memory_bytes: int):
        self._edges = edges
        self._memory_bytes = memory_bytes
        self._on_disk: list[deque[tuple[int, tuple[int, ...], np.dtype]]] = [
            deque() for _ in edges[1:]
        ]
        self._in_memory: list[list[np.ndarray]] = [[] for _ in edges[1:]]
        self._file: BinaryIO | None = None
        self._held_bytes = self._lowest = 0
        self.floor = int(edges[0])

    def push(self, block: np.ndarray) -> None:
        """Add a block of tuples, which must already be sorted by key."""
        offsets = np.searchsorted(block[0], self._edges)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._in_memory[bucket].append(
                block[:, offsets[bucket] : offsets[bucket + 1]]
            )
        self._held_bytes += block.nbytes
        if self._held_bytes > self._memory_bytes:
            self._spill()

    def pop(self) -> np.ndarray | None:
        """Remove and return the next block, sorted by key and then insertion order, or None if the queue is empty."""
        while not (self._on_disk[self._lowest] or self._in_memory[self._lowest]):
            if self._lowest + 1 == len(self._on_disk):
                return self._close()
            self._lowest += 1
        extents = self._on_disk[self._lowest]
        buffered = self._in_memory[self._lowest]
        low, high = self._edges[self._lowest : self._lowest + 2].tolist()
        is_single_key = high - low == 1
        self.floor = low if is_single_key else high
        if is_single_key and extents:
            return self._read(*extents.popleft())
        block = np.concatenate(
            [*(self._read(*extent) for extent in extents), *buffered], axis=1
        )
        extents.clear()
        buffered.clear()
        return block if is_single_key else block.take(stable_argsort(block[0]), axis=1)

    def _spill(self) -> None:
        self._file = self._file or _spill_file()
        self._file.seek(0, os.SEEK_END)
        for extents, buffered in zip(self._on_disk, self._in_memory, strict=True):
            if buffered:
                block = np.concatenate(buffered, axis=1)
                extents.append((self._file.tell(), block.shape, block.dtype))
                self._file.write(block.tobytes())
                buffered.clear()
        self._held_bytes = 0

    def _read(self, offset: int, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        block = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(block)
        return block

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None
