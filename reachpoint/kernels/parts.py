"""Farthest-first traversal with memory usage independent of the number of points.

Points are processed one chunk at a time, with the other chunks spilled to a temporary file.
Distances never increase, so a chunk is updated lazily, only when it may contain the next center.
"""

import heapq
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import cached_property
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from reachpoint.kernels.arrays import coalesce_batches, load_sorted_points
from reachpoint.kernels.traversal import Assignment

_VALUES_PER_CHUNK = 2**17
_SPILL_THRESHOLD_BYTES = 2**22


def iter_chunks(
    batches: Iterable[pa.RecordBatch], dimension: int
) -> Iterator[pa.Table]:
    """Rechunk points into tables of a few megabytes, regardless of the input batch size."""
    rows = max(1, _VALUES_PER_CHUNK // dimension)
    slices = (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )
    return coalesce_batches(slices, rows)


class SpillBuffer(ExitStack):
    """Array storage that spills to an anonymous temporary file after the first few megabytes."""

    def __init__(self):
        super().__init__()
        self._bytes = 0

    @cached_property
    def _file(self) -> BinaryIO:
        return self.enter_context(tempfile.TemporaryFile())

    def keep(self, array: np.ndarray) -> Callable[[], np.ndarray]:
        """Store `array` and return a function that loads it for reading and writing."""
        self._bytes += array.nbytes
        if self._bytes <= _SPILL_THRESHOLD_BYTES:
            return lambda: array
        file = self._file
        dtype = array.dtype
        shape = array.shape
        file.write(bytes(-file.tell() % dtype.alignment))
        offset = file.tell()
        file.write(array.tobytes("F"))
        file.flush()
        return lambda: np.asarray(np.memmap(file, dtype, "r+", offset, shape, "F"))


class Pick(NamedTuple):
    point_id: int | None
    vector: np.ndarray
    distance: float


class Traversal:
    """Selects centers into `picks`. Ties are broken by smallest id (nulls last), then row order."""

    def __init__(
        self, batches: Iterable[pa.RecordBatch], dimension: int, buffer: SpillBuffer
    ):
        self.picks: list[Pick] = []
        self._parts = [
            _PointChunk(rows, dimension, buffer)
            for rows in iter_chunks(batches, dimension)
        ]
        self._offers = sorted(map(self._offer, range(len(self._parts))))

    def extend(self, size: int) -> None:
        """Add the farthest point until there are `size` centers or all distances are zero."""
        while len(self.picks) < size:
            *_, chunk_idx, n_centers_seen, farthest = self._offers[0]
            if farthest.distance == 0:
                return
            if n_centers_seen == len(self.picks):
                self.picks.append(farthest)
            heapq.heapreplace(self._offers, self._offer(chunk_idx))

    def assignments(self) -> Iterator[tuple[Assignment, np.ndarray]]:
        """Yield each chunk's up-to-date center assignment and its point weights."""
        return (
            (chunk.assignment(self.picks), chunk.weights()) for chunk in self._parts
        )

    def _offer(self, chunk_idx: int) -> tuple:
        """Build a chunk's heap entry: the sort key followed by the chunk's farthest point."""
        pick = self._parts[chunk_idx].farthest(self.picks)
        return (
            -pick.distance,
            pick.point_id is None,
            pick.point_id,
            chunk_idx,
            len(self.picks),
            pick,
        )


class _PointChunk:
    """Points sorted by id, with their assignment to the centers processed so far."""

    def __init__(self, rows: pa.Table, dimension: int, buffer: SpillBuffer):
        ids, vectors, weights = load_sorted_points(rows.to_batches(), dimension)
        initial = Assignment(vectors)
        self.weights = buffer.keep(weights)
        self._ids = buffer.keep(ids.fill_null(0).to_numpy())
        self._n_ids = len(ids) - ids.null_count
        self._state = [
            buffer.keep(array) for array in (vectors, initial.distance, initial.owner)
        ]
        self._picks_seen = 0

    def assignment(self, centers: list[Pick]) -> Assignment:
        assignment = Assignment.resume(
            *(load() for load in self._state), self._picks_seen
        )
        self._picks_seen = len(centers)
        return assignment.add(*(center.vector for center in centers[assignment.size :]))

    def farthest(self, centers: list[Pick]) -> Pick:
        assignment = self.assignment(centers)
        row = assignment.distance.argmax()
        point_id = int(self._ids()[row]) if row < self._n_ids else None
        return Pick(
            point_id, assignment.points[row].copy(), float(assignment.distance[row])
        )
