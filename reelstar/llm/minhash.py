"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh32_intdigest

from reelstar.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chain_hashes,
    run_start_mask,
    concat_ranges,
    factorize_rows,
    sliding_reduce,
)

# Characters hashed per batch, kept small enough to fit in the CPU cache.
_CHARS_PER_BATCH = 48 * 1024

# Shingle columns per matrix multiplication.
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity measure and LSH parameters for near-duplicate line detection.

    Two lines are near-duplicates if the Jaccard similarity of their shingle sets (substrings of
    `shingle_chars` characters) is at least `threshold`. They become a candidate pair if they match
    in any of `bands` bands of `band_rows` MinHash values. The defaults give 99.8% recall at the
    threshold and miss one pair in a million at similarity 0.9. All methods require lines of at
    least `shingle_chars` characters.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    band_rows: int = 5

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return one 64-bit LSH key per band and line."""
        end_offsets = np.cumsum([len(line) for line in lines], dtype=np.int64)
        batch_bounds = [
            *np.flatnonzero(run_start_mask(end_offsets // _CHARS_PER_BATCH)),
            len(lines),
        ]
        signatures = np.empty((self.bands * self.band_rows, len(lines)), np.uint32)
        # Multiplying by an odd number permutes the 32-bit hashes.
        multipliers = np.array(
            [xxh32_intdigest(b"", seed) | 1 for seed in range(len(signatures))],
            np.uint32,
        )
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            code_points, starts, counts = self._shingle_starts(lines[start:end])
            hashes64 = (
                sliding_reduce(
                    chain_hashes, code_points.astype(np.uint64), self.shingle_chars
                )
                * GOLDEN_RATIO_64
            )
            hashes = (hashes64 >> np.uint64(32)).astype(np.uint32)[starts]
            offsets = lengths_to_offsets(counts)[:-1]
            permuted = np.empty_like(hashes)
            for row, multiplier in zip(signatures[:, start:end], multipliers):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), offsets, out=row
                )

        keys = np.arange(self.bands, dtype=np.uint64).repeat(len(lines))
        for row in signatures.reshape(self.band_rows, -1):
            keys = chain_hashes(keys, row)
        return (keys * GOLDEN_RATIO_64).reshape(self.bands, -1)

    def shingles(self, line: str) -> set[str]:
        width = self.shingle_chars
        return {line[i : i + width] for i in range(len(line) - width + 1)}

    def alike(self, left: set[str], right: set[str]) -> bool:
        n_shared = len(left & right)
        return n_shared / (len(left) + len(right) - n_shared) >= self.threshold

    def alike_matrix(
        self, lines: Sequence[str], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean near-duplicate matrix for the lines indexed by `left` and `right`."""
        code_points, starts, counts = self._shingle_starts(lines)
        shingle_ids = factorize_rows(
            sliding_window_view(code_points, self.shingle_chars)[starts]
        )
        line_ids = np.arange(len(lines)).repeat(counts)
        flat_indices = np.sort(shingle_ids.astype(np.int64) * len(lines) + line_ids)
        shingle_ids, line_ids = np.divmod(
            flat_indices[run_start_mask(flat_indices)], len(lines)
        )
        set_sizes = np.bincount(line_ids)

        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        line_ids = line_ids[is_shared]
        columns = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
        batch_bounds = [
            *np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_BATCH)),
            len(columns),
        ]
        n_shared = np.zeros((len(left), len(right)))
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            incidence = np.zeros(
                (len(lines), columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[line_ids[start:end], columns[start:end] - columns[start]] = 1
            n_shared += incidence[left] @ incidence[right].T
        return (
            n_shared / (set_sizes[left, None] + set_sizes[right] - n_shared)
            >= self.threshold
        )

    def _shingle_starts(
        self, lines: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated code points, shingle start offsets and shingle count per line."""
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, lines), np.int64)
        counts = lengths - self.shingle_chars + 1
        return (
            code_points,
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts),
            counts,
        )
