"""A priority queue that spills to storage, for tasks whose pending entries may not fit in memory."""

import heapq
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

from scanlens.task_files import resolve_filesystem

_BLOCK_ENTRIES = 1024
_MAX_RUNS = 64

Entry = tuple[int, ...]


class SpillingQueue:
    """A min-priority queue for tuples of ``width`` 64-bit integers.

    When the heap reaches ``capacity`` entries, it is spilled as a sorted run to a unique subdirectory of ``folder``.
    Only one block per run is held in memory, and runs are merged into one when they would exceed ``_MAX_RUNS``.
    Closing the queue deletes its spill files.
    """

    def __init__(self, width: int, capacity: int, folder: str):
        self._width = width
        self._capacity = capacity
        self._folder = f"{folder}/{uuid.uuid4().hex}"
        self._heap: list[Entry] = []
        # Heap of (next entry, run id, remaining entries) for each run that is not yet exhausted.
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []
        self.spills = 0

    def push(self, entry: Entry) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) >= self._capacity:
            sources = [sorted(self._heap)]
            if len(self._runs) >= _MAX_RUNS:
                sources += [
                    source for head, _, tail in self._runs for source in ([head], tail)
                ]
                self._runs = []
            self._heap = []
            run = self._write(heapq.merge(*sources))
            heapq.heappush(self._runs, (next(run), self.spills, run))

    def pop_before(self, limit: Entry) -> Iterator[Entry]:
        """Pop and yield all entries less than ``limit`` in ascending order."""
        while True:
            if self._runs and self._runs[0][0] < min([limit, *self._heap[:1]]):
                entry, run_id, run = heapq.heappop(self._runs)
                if next_entry := next(run, None):
                    heapq.heappush(self._runs, (next_entry, run_id, run))
                yield entry
            elif self._heap and self._heap[0] < limit:
                yield heapq.heappop(self._heap)
            else:
                return

    def _write(self, entries: Iterable[Entry]) -> Iterator[Entry]:
        fs, folder = resolve_filesystem(self._folder)
        fs.create_dir(folder)
        self.spills += 1
        path = f"{folder}/{self.spills}"
        with fs.open_output_stream(path) as output_stream:
            for block in batched(entries, _BLOCK_ENTRIES):
                output_stream.write(np.array(block, np.int64).tobytes())

        def read_run() -> Iterator[Entry]:
            with fs.open_input_stream(path) as input_stream:
                while buffer := input_stream.read(8 * self._width * _BLOCK_ENTRIES):
                    yield from map(
                        tuple,
                        np.frombuffer(buffer, np.int64)
                        .reshape(-1, self._width)
                        .tolist(),
                    )

        return read_run()

    def close(self) -> None:
        for *_, run in self._runs:
            run.close()
        if self.spills:
            fs, folder = resolve_filesystem(self._folder)
            fs.delete_dir(folder)
