"""Task-local, disk-backed arrays and priority queues with bounded memory usage."""

from __future__ import annotations

import io
import mmap
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_SAMPLE_STRIDE = 64
_MAX_RUNS_IN_MEMORY = 8


@dataclass(frozen=True)
class SpillConfig:
    """A task's spill directory, block size and per-queue buffer size. Sizes are in rows.

    Spill files are anonymous, so they are cleaned up even if the task is killed. If ``folder`` is
    not set, in-memory buffers are used instead.
    """

    folder: str | None
    block: int = 1 << 14
    buffer: int = 1 << 18

    def store(self, blocks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Write blocks sequentially and memory-map them as one flat, writable array."""
        disk_array = DiskArray(self, dtype)
        for block in blocks:
            disk_array.append(block)
        return disk_array.finish()

    def slices(self, size: int) -> Iterator[slice]:
        """Return block-sized slices covering an array of the given size."""
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class DiskArray:
    """An array that is written in blocks, then memory-mapped and paged in on demand."""

    def __init__(self, config: SpillConfig, dtype: type) -> None:
        self._file = (
            tempfile.TemporaryFile(dir=config.folder) if config.folder else io.BytesIO()
        )
        self._dtype = dtype

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.write(np.asarray(values, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        """Close the file and return its contents. Storage is freed when the array is released."""
        with self._file as file:
            if not file.tell():
                return np.empty(0, self._dtype)
            if isinstance(file, io.BytesIO):
                return np.frombuffer(bytearray(file.getvalue()), self._dtype)
            file.flush()
            return np.frombuffer(mmap.mmap(file.fileno(), 0), self._dtype)


class DiskQueue:
    """An external-memory priority queue of int64 rows whose first column is a unique priority.

    Only the front of the queue (the smallest rows) is kept sorted. Other rows are buffered, spilled
    as sorted runs, and merged back one block at a time when the front is exhausted.
    """

    def __init__(self, config: SpillConfig, width: int) -> None:
        self._disk = config
        self._front = np.empty((0, width), np.int64)
        self._pending: list[np.ndarray] = []
        self._buffered: list[np.ndarray] = []
        self._spilled: list[np.ndarray] = []
        self._in_memory = 0

    def push(self, rows: np.ndarray) -> None:
        """Add rows in any order."""
        if len(self._front):
            belongs_in_front = rows[:, 0] < self._front[-1, 0]
            if belongs_in_front.any():
                self._front = _merge_sorted(
                    [self._front, rows.compress(belongs_in_front, axis=0)]
                )
                rows = rows.compress(~belongs_in_front, axis=0)
        if len(self._front) > self._disk.buffer:
            self._front, overflow = np.split(self._front, [self._disk.block])
            rows = np.concatenate([rows, overflow])
        if len(rows):
            self._pending.append(rows)
            self._in_memory += len(rows)
        if self._in_memory > self._disk.buffer:
            run = _merge_sorted(self._buffered + self._pending)
            self._spilled.append(self._disk.store([run], np.int64).reshape(run.shape))
            self._pending, self._buffered, self._in_memory = [], [], 0

    def front(self) -> np.ndarray:
        """Peek at a sorted batch of the smallest rows, which is empty only if the queue is."""
        if not len(self._front) and (self._in_memory or self._spilled):
            self._refill()
        return self._front

    def drop(self, count: int) -> None:
        """Remove the first ``count`` rows from the front."""
        self._front = self._front[count:]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in sorted order, one block at a time."""
        while len(rows := self.front()):
            self.drop(len(rows))
            yield rows

    def _refill(self) -> None:
        if self._pending:
            self._buffered.append(_merge_sorted(self._pending))
            self._pending = []
        if len(self._buffered) > _MAX_RUNS_IN_MEMORY:
            self._buffered.sort(key=len, reverse=True)
            self._buffered[2:] = [_merge_sorted(self._buffered[2:])]
        block_size = self._disk.block
        runs = self._buffered + self._spilled
        stride = min(_SAMPLE_STRIDE, block_size)
        samples = np.sort(
            np.concatenate([run[:block_size, 0][::-stride] for run in runs])
        )
        pivot = samples[: block_size // stride][-1]
        prefixes = []
        for run_list in (self._buffered, self._spilled):
            splits = [(run, run[:, 0].searchsorted(pivot, "right")) for run in run_list]
            prefixes += [run[:index] for run, index in splits]
            run_list[:] = [run[index:] for run, index in splits if index < len(run)]
        self._front, self._in_memory = _merge_sorted(prefixes), sum(
            map(len, self._buffered)
        )


def _merge_sorted(parts: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(parts)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)
