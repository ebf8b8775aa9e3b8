"""Task-local helpers for building word shingle sets and comparing them in bounded blocks."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from daytally.llm.arrays import (
    in_duplicate_run,
    to_list_array,
    lengths_to_offsets,
    run_starts,
    to_struct_array,
    ragged_indices,
)
from daytally.llm.words import WHITESPACE, split_words

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return the sorted, distinct shingle hashes of each text."""
    text_idx, _, hashes = split_words(texts, WHITESPACE).windows(shingle_words)
    hashes = hashes.view(np.int64)
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_idx))):
        hashes[start:end].sort()
    is_run_start = run_starts(text_idx, hashes)
    return to_list_array(
        hashes[is_run_start], np.bincount(text_idx[is_run_start], minlength=len(texts))
    )


def profile_sets(shingle_words: int, share: Fraction, texts: pa.Array) -> pa.Array:
    """Return each shingle set's size, digest (null if the set is empty) and probes.

    Probes are the set's hashes that fall within a fixed fraction ``share`` of the hash space.
    """
    sets = shingle_sets(shingle_words, texts)
    hashes = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    digests = [
        xxhash.xxh128_digest(hashes[start:end]) if start < end else None
        for start, end in pairwise(offsets)
    ]
    is_probe = hashes & 0xFFFF < int(share * 0x10000)
    return to_struct_array(
        n_shingles=np.diff(offsets).astype(np.int64),
        digest=pa.array(digests, pa.binary()),
        probes=to_list_array(
            hashes[is_probe], np.diff(lengths_to_offsets(is_probe)[offsets])
        ),
    )


def spanning_edges(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Return an edge ``(a, b)`` from each set to the first set in its connected component.

    ``sets`` has columns ``(doc_id, shingles)``. Self-loops are omitted.
    """
    adjacency = _adjacency_matrix(sets, threshold)
    nodes = roots = np.arange(len(sets))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            break
        roots = min_roots[min_roots]
    doc_id = sets["doc_id"].to_numpy()
    return pa.table({"a": doc_id[roots != nodes], "b": doc_id[roots[roots != nodes]]})


def count_edges(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Count the documents adjacent to each row of ``sets (doc_id, shingles, copies, block)``.

    If the rows come from two blocks, only cross-block edges are counted.
    """
    adjacency = _adjacency_matrix(sets, threshold)
    block = sets["block"].to_numpy()
    is_cross_block = block[:, None] != block
    adjacency &= (
        is_cross_block if is_cross_block.any() else ~np.eye(len(sets), dtype=bool)
    )
    return pa.table(
        {"doc_id": sets["doc_id"], "links": adjacency @ sets["copies"].to_numpy()}
    )


def _adjacency_matrix(sets: pa.Table, threshold: Fraction) -> np.ndarray:
    shingles = sets["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    intersections = _intersection_sizes(shingles.flatten().to_numpy(), sizes)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    is_shared = in_duplicate_run(is_run_start)
    row = ragged_indices(sizes)[0][order[is_shared]]
    column = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = np.flatnonzero(run_starts(column // _COLUMN_BATCH_SIZE))
    for start, end in pairwise([*batch_starts, len(column)]):
        incidence = np.zeros(
            (len(sizes), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - column[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
