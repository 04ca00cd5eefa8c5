"""Sparse word-level suffix trees, whose deep nodes identify repeated substrings.

Each window of a text has an anchor: the position of its minimizer, the word n-gram with the lowest
hash. Identical windows have their anchors at the same offset, and adjacent windows usually share
one, so a tree only needs the suffixes that start at anchors (Grabowski and Raniszewski, 2015). Each
suffix has a segment covering all of its windows, whose first `lead` words precede the anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelstar.llm.arrays import (
    chain_hashes,
    run_start_mask,
    sliding_reduce,
    find_true_runs,
)
from reelstar.llm.words import WordBatch

_LOW_32_BITS = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Each anchor's text index, n-gram hash, segment bounds and offset within the segment."""

    texts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


def anchor_word_count(window: int) -> int:
    """Return the length of an anchor's n-gram, which all of the anchor's windows contain."""
    return max(2 * window // 5, 1)


def find_anchors(words: WordBatch, window: int) -> Anchors:
    keys = sliding_reduce(chain_hashes, words.hashes(), anchor_word_count(window))
    # Pack the position into each hash's low 32 bits, so the minimum also gives the leftmost argmin.
    packed = keys & ~_LOW_32_BITS | np.arange(len(keys), dtype=np.uint64)
    text_indices, starts = words.windows(window)
    minimizers = sliding_reduce(
        np.minimum, packed, window - anchor_word_count(window) + 1
    )[starts]
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    positions = (minimizers[run_starts] & _LOW_32_BITS).view(np.int64)
    starts = starts[run_starts]
    ends = starts + np.diff(run_starts, append=len(minimizers)) + window - 1
    return Anchors(
        text_indices[run_starts],
        keys[positions].view(np.int64),
        starts,
        ends,
        positions - starts,
    )


class SuffixTree:
    """A suffix tree stored as a suffix array and a longest common prefix (LCP) array.

    An internal node is a run of leaves whose LCP is at least the node's depth (Abouelhoda, Kurtz
    and Ohlebusch, 2004).
    """

    def __init__(self, suffixes: np.ndarray) -> None:
        """Build the tree from a matrix with one row of symbols per leaf."""
        self._order = np.argsort(suffixes.view(f"S{suffixes.strides[0]}").ravel())
        leaves = suffixes[self._order]
        prefix_mask = np.logical_and.accumulate(leaves[1:] == leaves[:-1], axis=1)
        self._parting = np.append(0, prefix_mask.sum(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at or below `depth` on each leaf's path."""
        nodes = np.empty(len(self._order), np.int64)
        nodes[self._order] = np.cumsum(self._parting < depth)
        return nodes


def find_duplicate_ranges(
    segments: WordBatch, leads: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of windows seen in a smaller `doc_id`.

    Each node is a right-maximal repeat. A second tree, built from the words before each anchor in
    reverse, extends it to the left. Leaves share the window starting `lookback` words before their
    anchors if they share a node in both trees, at depths that sum to the window size.
    """
    anchors = segments.bounds[:-1] + leads

    def gather_symbols(
        positions: np.ndarray, step: int, lengths: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(max(lengths.max(), 1))
        symbols = segments.ids.take(positions[:, None] + step * offsets, mode="clip")
        return np.where(offsets < lengths[:, None], symbols, -1)

    suffix_lengths = segments.counts - leads
    forward_tree = SuffixTree(gather_symbols(anchors, 1, suffix_lengths))
    backward_tree = SuffixTree(gather_symbols(anchors - 1, -1, leads))

    is_duplicate = np.zeros((len(leads), leads.max() + 2), bool)
    for lookback in range(leads.max() + 1):
        leaves = np.flatnonzero(
            (leads >= lookback) & (suffix_lengths >= window - lookback)
        )
        nodes = (
            forward_tree.nodes_at(window - lookback) << 32
            | backward_tree.nodes_at(lookback)
        )[leaves]
        unique_nodes, group_ids = np.unique(nodes, return_inverse=True)
        min_doc_ids = np.full(len(unique_nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        is_duplicate[leaves, leads[leaves] - lookback] = (
            min_doc_ids[group_ids] < doc_ids[leaves]
        )

    run_starts, run_ends = find_true_runs(is_duplicate.ravel())
    leaves, starts = np.divmod(run_starts, is_duplicate.shape[1])
    return leaves, starts, starts + (run_ends - run_starts) + window - 1
