"""Helpers for converting between Spark's Arrow batches and the NumPy arrays used by kernels."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_series(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no series spans two batches.

    Yields each new batch with its series sizes. Buffers only one batch and one series at a time.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        run_ends = pc.run_end_encode(rows[key]).run_ends.to_numpy()
        sizes = np.diff(run_ends, prepend=0)
        pending = [rows[-sizes[-1] :]]
        if len(sizes) > 1:
            yield rows[: -sizes[-1]], sizes[:-1]
    for rows in pending:
        yield rows, np.array([len(rows)])


def chunk_by_row_count(parts: Iterable[tuple], min_rows: int) -> Iterator[list[tuple]]:
    """Group parts into chunks of at least ``min_rows`` rows. The last chunk may be smaller.

    A part's row count is the length of its first element.
    """
    chunk, row_count = [], 0
    for part in parts:
        chunk.append(part)
        row_count += len(part[0])
        if row_count >= min_rows:
            yield chunk
            chunk, row_count = [], 0
    if chunk:
        yield chunk


def without_repeats(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the numeric column ``key``, keeping the first occurrence."""
    for batch in batches:
        yield batch.take(
            np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[1]
        )


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, mapping null to NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists, mapping NaN to null."""
    values = matrix.ravel()
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values, mask=np.isnan(values)))
