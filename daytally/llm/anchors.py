"""Sample positions for a sparse suffix array so that every long repeated substring is detected.

An **anchor** is a minimizer: the position with the smallest hash among ``minimizer_span``
consecutive positions. It depends only on nearby bytes, so identical substrings have anchors at
the same relative offsets. The bytes from one anchor to the next form a **phrase**.

A **window** is any substring of ``min_bytes`` bytes. It is assigned to the minimizer of its first
``minimizer_span`` positions, and contains that anchor's **core**: the phrases covered by all of
the anchor's windows. Two windows are therefore equal if and only if their cores and the
**flanks** on both sides are equal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daytally.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffers,
    uint64_windows,
    hash_spans,
    lengths_to_offsets,
    run_starts,
    ragged_indices,
)

# Number of bytes hashed at each position. Consecutive phrases overlap by the same amount.
_HASHED_BYTES = 8
MIN_WINDOW_BYTES = 3 * _HASHED_BYTES

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """The anchors of a batch of texts, in order. Positions are byte offsets into ``data``."""

    min_bytes: int
    data: np.ndarray
    text_starts: np.ndarray
    first_of_text: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    core_phrases: np.ndarray

    def phrases(self) -> dict[str, np.ndarray]:
        """Return each phrase's ``text`` and ``phrase`` indices, ``hash`` and anchor core size."""
        text_idx, phrase_idx = ragged_indices(
            np.maximum(np.diff(self.first_of_text) - 1, 0)
        )
        idx = self.first_of_text[text_idx] + phrase_idx
        lengths = self.position[idx + 1] - self.position[idx] + _HASHED_BYTES
        return {
            "text": text_idx,
            "phrase": phrase_idx.astype(np.int32),
            "core_phrases": self.core_phrases[idx].astype(np.int32),
            "hash": hash_spans(self.data, self.position[idx], lengths).view(np.int64),
        }

    def surroundings(self, text_idx: np.ndarray, phrase_idx: np.ndarray) -> dict:
        """Return the window bounds and flanking bytes of the anchors that start the given phrases.

        The result holds the ``start`` of the first window in its text, its ``lead`` before the
        anchor, the number of ``windows``, the core size, and the bytes of both ``flanks``.
        """
        idx = self.first_of_text[text_idx] + phrase_idx
        positions = self.position[idx]
        starts = self.first_window[idx]
        num_windows = self.windows[idx]
        core_bytes = (
            self.position[idx + self.core_phrases[idx]] + _HASHED_BYTES - positions
        )
        flank_sizes = np.where(
            num_windows > 0, num_windows - 1 + self.min_bytes - core_bytes, 0
        )
        row_idx, flank_offset = ragged_indices(flank_sizes)
        byte_idx = starts[row_idx] + flank_offset
        byte_idx += core_bytes[row_idx] * (byte_idx >= positions[row_idx])
        return {
            "start": (starts - self.text_starts[text_idx]).astype(np.int32),
            "lead": (positions - starts).astype(np.int32),
            "windows": num_windows.astype(np.int32),
            "core_bytes": core_bytes.astype(np.int32),
            "flanks": to_binary_array(
                self.data[byte_idx], lengths_to_offsets(flank_sizes)
            ),
        }


def find_anchors(texts: pa.Array, min_bytes: int) -> Anchors:
    """Find the anchors for windows of ``min_bytes`` bytes. Shorter texts have no anchors."""
    minimizer_span = 1 << (min_bytes // 3).bit_length() - 1
    context_bytes = minimizer_span + _HASHED_BYTES - 1
    data, offsets = to_byte_buffers(texts)
    minimizers = _minimizer_positions(data, minimizer_span)

    is_run_start = run_starts(minimizers)
    is_run_start[offsets[offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    text_ends = offsets[text_idx + 1]
    in_bounds = (starts + context_bytes <= text_ends) & (
        text_ends - offsets[text_idx] >= min_bytes
    )
    stops = np.minimum(
        np.append(starts[1:], len(minimizers))[: len(starts)], text_ends - min_bytes + 1
    )
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    text_ends = text_ends[in_bounds]

    positions = minimizers[starts].astype(np.int64)
    min_window_ends = np.minimum(positions + min_bytes - minimizer_span + 1, text_ends)
    core_end_idx = np.searchsorted(
        positions, minimizers[min_window_ends - context_bytes]
    )
    return Anchors(
        min_bytes,
        data,
        offsets,
        np.searchsorted(positions, offsets),
        positions,
        starts,
        np.maximum(stops - starts, 0),
        core_end_idx - np.arange(len(positions)),
    )


def _minimizer_positions(data: np.ndarray, minimizer_span: int) -> np.ndarray:
    """Return the leftmost minimizer of each sliding span. The span must be a power of two."""
    keys = uint64_windows(data) * GOLDEN_GAMMA
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < minimizer_span:
        keys = np.minimum(keys[:-width], keys[width:])
        width = 2 * width
    return keys.astype(np.uint32)
