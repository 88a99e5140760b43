"""A priority queue of Arrow rows that bounds memory use by spilling to disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

# Number of runs merged into one run of the next level. This limits the number of open files.
FAN_IN = 16


@dataclass(frozen=True)
class QueueLimits:
    """A queue's spill threshold in bytes and its output block size in rows."""

    memory_bytes: int = 24 << 20
    block_rows: int = 1 << 16

    @property
    def frame_rows(self) -> int:
        """The number of rows to read ahead from each spilled run."""
        return max(self.block_rows // 8, 1)


class SpillDirectory:
    """A task attempt's directory under ``uri``, created on the first spill and deleted on exit."""

    def __init__(self, uri: str, limits: QueueLimits):
        self.limits = limits
        self.spilled_runs = 0
        self._uri = uri

    def __enter__(self) -> SpillDirectory:
        return self

    def __exit__(self, *_) -> None:
        if self.spilled_runs:
            self._files.delete_dir(self._folder)

    def spill(
        self, blocks: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Write the blocks eagerly and return a single-use iterator that reads them in frames."""
        if not self.spilled_runs:
            self._files, root = FileSystem.from_uri(self._uri)
            self._folder = f"{root}/spill-{uuid.uuid4().hex}"
            self._files.create_dir(self._folder)
        self.spilled_runs += 1
        path = f"{self._folder}/run-{self.spilled_runs}"
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with self._files.open_output_stream(path) as file:
            with pa.ipc.new_stream(file, schema, options=options) as writer:
                for block in blocks:
                    writer.write_table(pa.table(block), self.limits.frame_rows)
        return self._frames(path)

    def _frames(self, path: str) -> Iterator[pa.RecordBatch]:
        with self._files.open_input_stream(path) as file:
            yield from pa.ipc.open_stream(
                file, options=pa.ipc.IpcReadOptions(use_threads=False)
            )
        self._files.delete_file(path)


class _SortedRun:
    """A sorted run with its head frame in memory and, at level 1 and above, the rest on disk."""

    def __init__(self, frames: Iterable[pa.RecordBatch], level: int):
        self.level = level
        self._frames = iter(frames)
        self._advance()

    def _advance(self) -> None:
        self.head = next(self._frames, None)
        if self.head is not None:
            self.keys = self.head["key"].to_numpy(zero_copy_only=False)
            self.held_bytes = self.head.nbytes

    def take_through(self, max_key) -> pa.RecordBatch:
        num_rows = int(
            np.searchsorted(self.keys, np.array([max_key], self.keys.dtype), "right")[0]
        )
        batch, self.head, self.keys = (
            self.head[:num_rows],
            self.head[num_rows:],
            self.keys[num_rows:],
        )
        if not len(self.keys):
            self._advance()
        return batch


class SpillQueue:
    """A priority queue that returns blocks of rows ordered by ``key``, an integer or binary column.

    Pushed blocks become sorted runs. When they exceed the memory limit they are merged into a run
    on disk, with only one frame kept in memory (a sequence heap, Sanders, 2000).
    """

    def __init__(self, spill_dir: SpillDirectory):
        self._space = spill_dir
        self._runs: list[_SortedRun] = []

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        """Pop blocks until the queue is empty. Rows may be pushed during iteration."""
        while self._runs:
            yield self.pop(self._space.limits.block_rows)

    def push(self, batch: pa.RecordBatch) -> None:
        if len(batch):
            self._runs.append(_SortedRun([_sort_by_key(batch)], level=0))
        buffered_bytes = sum(run.held_bytes for run in self._runs if run.level == 0)
        for level in count():
            runs = [run for run in self._runs if run.level == level]
            is_full = level == 0 and buffered_bytes > self._space.limits.memory_bytes
            if not is_full and (level == 0 or len(runs) < FAN_IN):
                return
            merge_queue = SpillQueue(self._space)
            merge_queue._runs, self._runs = runs, [
                run for run in self._runs if run.level != level
            ]
            self._runs.append(
                _SortedRun(self._space.spill(merge_queue, batch.schema), level + 1)
            )

    def pop(self, num_rows: int) -> pa.RecordBatch:
        """Remove and return up to ``num_rows`` rows in key order. The queue must not be empty."""
        batches, row_count = [], 0
        while self._runs and row_count < num_rows:
            # No run can have an unread key below the smallest lookahead key.
            lookahead = max(
                (num_rows - row_count) // len(self._runs), self._space.limits.frame_rows
            )
            max_key = min(run.keys[:lookahead][-1] for run in self._runs)
            slices = [
                run.take_through(max_key)
                for run in self._runs
                if run.keys[0] <= max_key
            ]
            batches += slices
            row_count += sum(map(len, slices))
            self._runs = [run for run in self._runs if run.head is not None]
        merged = _sort_by_key(pa.concat_batches(batches))
        if row_count > num_rows:
            self._runs.append(_SortedRun([merged[num_rows:]], level=0))
        return merged[:num_rows]


def _sort_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    if pa.types.is_binary(batch["key"].type):
        encoded = batch["key"].dictionary_encode()
        keys = pc.rank(encoded.dictionary).to_numpy()[encoded.indices.to_numpy()]
    else:
        keys = batch["key"].to_numpy()
    return batch if (keys[:-1] <= keys[1:]).all() else batch.take(np.argsort(keys))
