"""NumPy helpers for ragged arrays within a task, stored as one flat array plus offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits, for order-sensitive hash combining.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def in_duplicate_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs longer than one, given the :func:`run_starts` mask."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all duplicated values, and one representative of each distinct value."""
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    is_duplicate = np.empty_like(is_run_start)
    is_representative = np.empty_like(is_run_start)
    is_duplicate[order], is_representative[order] = (
        in_duplicate_run(is_run_start),
        is_run_start,
    )
    return is_duplicate, is_representative


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of the given integer columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes * GOLDEN_GAMMA + column.astype(np.uint64))
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    num_words = (lengths + 7) // 8
    span_idx, word_idx = ragged_indices(num_words)
    words = uint64_windows(data)[starts[span_idx] + 8 * word_idx]
    words &= _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * word_idx, 8)]
    return hash_rows(
        np.add.reduceat(hash_rows(words, word_idx), lengths_to_offsets(num_words)[:-1]),
        lengths,
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array. Nulls become empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts to bound task memory regardless of batch size."""
    return slices_by_size(np.diff(to_byte_buffers(texts)[1]), max_bytes)


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int
) -> pa.Array:
    """Apply ``func`` to ``texts`` one chunk at a time and concatenate the results."""
    results = [func(texts[chunk]) for chunk in chunk_slices(texts, max_bytes)]
    return pa.concat_arrays(results) if results else func(texts)
