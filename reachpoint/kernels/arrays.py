"""Vector conversions between Arrow columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Merge consecutive batches into tables of at least `min_rows`; the last may be smaller."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, stored column-major because distances are summed by axis."""
    return np.asfortranarray(pc.list_flatten(vectors).to_numpy().reshape(-1, dimension))


def load_sorted_points(
    batches: Iterable[pa.RecordBatch], dimension: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return `point_id`, the `features` matrix and `weight`, sorted by id with nulls last.

    Batches are not retained and columns are sorted one at a time, to avoid holding two copies of
    the points in memory.
    """
    dtypes = [np.int64, np.bool_, np.int64, *[np.float64] * dimension]
    buffers = [bytearray() for _ in dtypes]
    for batch in batches:
        ids = batch["point_id"]
        vectors = to_matrix(batch["features"], dimension)
        columns = ids.fill_null(0), ids.is_null(), batch["weight"], *vectors.T
        for index, column in enumerate(columns):
            buffers[index] += np.asarray(column, dtypes[index]).tobytes()
    order = np.lexsort(tuple(map(np.frombuffer, buffers[:2], dtypes)))

    def pop_sorted_column(out: np.ndarray | None = None) -> np.ndarray:
        # Use "clip" because the default mode of `take` buffers `out` in a temporary copy.
        return np.frombuffer(buffers.pop(0), dtypes.pop(0)).take(
            order, out=out, mode="clip"
        )

    ids = pa.array(pop_sorted_column(), mask=pop_sorted_column())
    weights = pop_sorted_column()
    matrix = np.empty((len(order), dimension), order="F")
    for axis in matrix.T:
        pop_sorted_column(axis)
    return ids, matrix, weights


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key` so that no group spans multiple batches."""
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered
