"""Array steps for the work inside a task.

Many sequences are held end to end in one array, with `bounds` that say where each begins and, in
one more entry, where the last ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The golden ratio as a 64-bit fraction, the usual multiplier for scattering bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of the given ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the half-open ranges in which `flags` is true throughout."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them. The first always does."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The 64-bit hash of one hash followed by another."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    return mixed


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """`combine` over every `width` consecutive values, in a logarithmic number of passes.

    The last pass joins two parts that overlap, which does no harm to a minimum or a hash.
    """
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = combine(values[:-step], values[step:])
        reached += step
    return values


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are the same for two rows exactly if the rows are."""
    if not len(matrix):
        return np.zeros(0, np.int32)
    cells = np.ascontiguousarray(matrix)
    kind = pa.binary(cells.shape[1] * cells.itemsize)
    rows = pa.Array.from_buffers(kind, len(cells), [None, pa.py_buffer(cells)])
    return rows.dictionary_encode().indices.to_numpy()


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each sequence as one binary value, without copying them."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
