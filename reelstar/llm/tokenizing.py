"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded once."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelstar.llm.arrays import to_binary_array, lengths_to_offsets
from reelstar.llm.batches import to_utf8_bytes

# Token ids are stored and returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The target batch size for encoding, and the number of words a worker caches between batches.
BATCH_BYTES = 8 * 1024**2
REMEMBERED_WORDS = 900_000

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXTS_PER_BATCH = 1024

# Split text before a space or newline that precedes a word, and between a letter and punctuation.
# A UTF-8 lead byte can start a word only if no whitespace character starts with that byte.
_GAP, _OPENER, _LETTER, _STOP = 1, 2, 4, 8
_BYTES_BY_CLASS = {
    _GAP: b" \n",
    _OPENER: bytes(
        {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)} - set(b"<[")
    ),
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?#$%&*",
}
_BYTE_CLASSES = bytes(
    sum(flag for flag, members in _BYTES_BY_CLASS.items() if b in members)
    for b in range(256)
)

# Per-word encoding is enabled only if it matches whole-text encoding on this sample.
_PROBE_TEXT = (
    "It's a trial, of  12345 words!\nA line. \n\n  Éa (b) 日本 語; c?!\nd  e: f#  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the worker's cached encoder. The file must exist at `path` on every executor."""
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """A caching encoder that matches the tokenizer's whole-text output, adding no special tokens.

    Tokenizers that pre-tokenize into words encode a word the same way in any context, so its ids
    can be cached. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = self._encode_each(self._words)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(["  ".join([_PROBE_TEXT, *added_tokens, "end"])], pa.binary())
        whole_text_ids = self._encode_each(probe)
        per_word_ids = self._encode_each(_pretokenize(probe)[0])
        self.by_word = whole_text_ids.flatten() == per_word_ids.flatten()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        if self.by_word:
            words, text_offsets = _pretokenize(texts)
            id_lists = self._look_up(words)
        else:
            id_lists = self._encode_each(texts)
            text_offsets = np.arange(len(texts) + 1)
        ids = id_lists.values.to_numpy()
        token_offsets = id_lists.offsets.to_numpy()[text_offsets]
        pa.default_memory_pool().release_unused()
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_lists = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = [
                text.decode(errors="replace")
                for text in to_utf8_bytes(texts.slice(start, _TEXTS_PER_BATCH))
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_lists)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any new words."""
        # Evict the newer half of the cache, since frequent words tend to be seen early.
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes > 32 * REMEMBERED_WORDS
        ):
            self._words = self._words[: len(self._words) // 2]

        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._encode_each(encoded.dictionary[n_cached:])
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids[:n_cached], new_ids]
        )
        return self._ids.take(encoded.indices[n_cached:])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens and return it with per-text offsets."""
    content = b"".join(to_utf8_bytes(texts))
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[:-2] = (before & _GAP > 0) & (after & _OPENER > 0)
    split_mask[text_offsets[1:] - 1] = (
        False  # The lookahead must not cross into the next text.
    )
    split_mask[1:-1] |= (before & _LETTER > 0) & (after & _STOP > 0)
    split_mask[text_offsets] = True
    offsets = np.flatnonzero(split_mask)
    return to_binary_array(np.frombuffer(content, np.uint8), offsets), np.searchsorted(
        offsets, text_offsets
    )
