"""Vectorized word splitting and hashing for batches of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelstar.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    concat_ranges,
    sliding_reduce,
)
from reelstar.llm.batches import to_utf8_bytes

# Word delimiters: space and the five ASCII control characters from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


class WordBatch:
    """The flattened words of a batch, dictionary-encoded as `ids` into a per-batch `vocabulary`."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.strings = word_lists.flatten()
        encoded = self.strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.counts = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = lengths_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each `width`-word window within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def ngrams(self, max_n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram of up to `max_n` words."""
        hashes = self.hashes()
        text_indices = []
        ngram_hashes = []
        for width in range(1, max_n + 1):
            indices, starts = self.windows(width)
            text_indices.append(indices)
            ngram_hashes.append(sliding_reduce(chain_hashes, hashes, width)[starts])
        return np.concatenate(text_indices), np.concatenate(ngram_hashes)
