"""Executor-side helpers for converting between Arrow and NumPy arrays and batching by size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most `max_size` each. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            int(np.searchsorted(end_offsets, max_offset, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Batch texts by byte length using `slice_by_size`. The texts must be non-null."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying the bytes. Inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the list offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)
