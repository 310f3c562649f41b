"""NumPy operations on ragged arrays: a flat array split into groups by Arrow-style ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def segment_max(
    values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the maximum of each group, or ``fill_value`` for an empty group."""
    maxima = np.full(len(offsets) - 1, fill_value)
    non_empty = np.diff(offsets) > 0
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each non-empty group."""
    group_ids = owners(offsets)
    max_indices = np.flatnonzero(values == segment_max(values, offsets, 0.0)[group_ids])
    return max_indices[run_offsets(group_ids[max_indices])[:-1]]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge overlapping ones. Adjacent intervals are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct row of 32-bit integer columns, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32, casting="unsafe").reshape(-1)
    keys = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(columns[0]), [None, pa.py_buffer(rows)]
    )
    return keys.dictionary_encode().indices.to_numpy()


def is_duplicate_row(*columns: np.ndarray) -> np.ndarray:
    """Return whether each row of 32-bit integer columns duplicates an earlier row."""
    return np.diff(np.maximum.accumulate(factorize_rows(*columns)), prepend=-1) == 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unpack_ranges(
    column: pa.ListArray, base_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of ranges into starts and ends, shifted by each list's base offset."""
    shifts = np.repeat(base_offsets, column.value_lengths().fill_null(0).to_numpy())
    starts, ends = (bound.to_numpy() + shifts for bound in column.flatten().flatten())
    return starts, ends


def pack_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of fixed-width numbers into one binary value without copying."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binaries(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flat numbers and offsets. Inverse of :func:`pack_binaries`."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
