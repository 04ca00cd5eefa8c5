"""Range coding of token id blocks using an adaptive mixture of three context models.

A block is split into lanes of consecutive ids. Each lane has its own coder state, and all lanes
share one model and advance in lockstep, so each step is vectorized over one id per lane. The model
is reset for every block, so blocks can be decoded independently.

Block layout (all integers are unsigned little-endian):

    header   magic bytes; then 32 bits each: id count, lane count, max id + 1, CRC-32 of the ids
    sizes    16 bits per lane: its number of code words
    code     the 32-bit code words of each lane, concatenated
    trailer  32 bits: CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib
from math import ceil

import numpy as np

from reelstar.llm.arrays import lengths_to_offsets

MAGIC = b"TKR1"
_HEADER = struct.Struct("<4s4I")
_TRAILER = struct.Struct("<I")

LANE_IDS = 512
ID_LIMIT = 1 << 19

# Probabilities are fixed-point integers: an order-0 frequency times a mixing weight.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# The coder uses a 62-bit interval and emits a 32-bit word when the width drops below 2**30.
_WORD_BITS, _REST_BITS = 32, 30
_FULL_WIDTH = 1 << (_WORD_BITS + _REST_BITS)
_LEAST_WIDTH = 1 << _REST_BITS
_SPARE_BITS = _WORD_BITS - _REST_BITS

_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_PAIR_SLOTS = 1 << 19


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


class _Predictor:
    """Maps each context to its most frequent recent next id and a confidence counter."""

    def __init__(self, n_slots: int) -> None:
        self._table = np.zeros(n_slots, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._table.take(contexts)
        self._contexts = contexts
        self.guess, self.trust = entries >> _CONFIDENCE_BITS, entries & _MAX_CONFIDENCE

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update confidence (+3 on a hit, -1 on a miss) and replace predictions that go below 0."""
        is_hit = self.guess == ids
        confidence = np.minimum(
            self.trust + (is_hit * np.int32(4) - 1), _MAX_CONFIDENCE
        )
        entries = np.where(
            confidence < 0,
            ids << _CONFIDENCE_BITS,
            self.guess << _CONFIDENCE_BITS | confidence,
        )
        self._table.put(self._contexts, entries)
        return is_hit


class _Mixture:
    """Per-lane distribution of the next id, as a weighted mixture of order-0, 1 and 2 models.

    Order 0 uses the observed id frequencies. Orders 1 and 2 each put all their weight on a single
    id, predicted from the previous one or two ids. The mixing weights reflect how often each order
    was correct, conditioned on the confidence of the two predictions and whether they agree.
    """

    def __init__(self, id_limit: int, n_lanes: int) -> None:
        self._counts = np.zeros(id_limit, np.int64)
        self._wins = np.tile([4, 1, 1], (2 << 2 * _CONFIDENCE_BITS, 1))
        self._one = _Predictor(id_limit)
        self._two = _Predictor(_PAIR_SLOTS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._steps = 0
        self._new_ids = []
        self._new_wins = []
        self._rescale()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each id, the cumulative probability of lower ids and its own probability."""
        (pred1, mass1), (pred2, mass2) = self._stakes
        cum_prob = self._weight * self._below.take(ids)
        prob = self._weight * self._frequencies.take(ids)
        return (
            cum_prob + mass1 * (pred1 < ids) + mass2 * (pred2 < ids),
            prob + mass1 * (pred1 == ids) + mass2 * (pred2 == ids),
        )

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose probability intervals contain `targets` (inverse CDF lookup)."""
        if self._id_at is None:
            self._id_at = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        (pred1, mass1), (pred2, mass2) = self._stakes
        offset1 = (
            targets - self._weight * self._below.take(pred1) - mass2 * (pred2 < pred1)
        )
        offset2 = (
            targets - self._weight * self._below.take(pred2) - mass1 * (pred1 <= pred2)
        )
        pred_mass = np.minimum(np.maximum(offset1, 0), mass1)
        pred_mass += np.minimum(np.maximum(offset2, 0), mass2)
        return self._id_at.take((targets - pred_mass) // self._weight, mode="clip")

    def advance(self, ids: np.ndarray) -> None:
        """Update the model with the ids just coded and predict the next ones."""
        hit1 = self._one.learn(ids)
        hit2 = self._two.learn(ids)
        self._new_wins.append(3 * self._situations + hit2 + (hit1 | hit2))
        self._new_ids.append(ids)
        self._before_last, self._last = self._last, ids.astype(np.int64)
        self._steps += 1
        if self._steps.bit_count() == 1:  # Rescale each time the step count doubles.
            wins = np.bincount(
                np.concatenate(self._new_wins), minlength=self._wins.size
            )
            self._wins += wins.reshape(-1, 3)
            self._counts += np.bincount(
                np.concatenate(self._new_ids), minlength=len(self._counts)
            )
            self._new_ids, self._new_wins = [], []
            self._rescale()
        self._predict()

    def _rescale(self) -> None:
        self._frequencies = _quantize_counts(
            16 * self._counts + 1, 1 << _FREQUENCY_BITS
        )
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at = None
        self._weights = _quantize_counts(self._wins, 1 << _WEIGHT_BITS).T.copy()
        self._weights[1:] <<= _FREQUENCY_BITS

    def _predict(self) -> None:
        order1, order2 = self._one, self._two
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 0x9E3779B1 + self._last) & (_PAIR_SLOTS - 1)
        )
        self._situations = (order2.trust << _CONFIDENCE_BITS | order1.trust) << 1 | (
            order1.guess == order2.guess
        )
        self._weight, mass1, mass2 = self._weights.take(self._situations, axis=1)
        self._stakes = (order1.guess, mass1), (order2.guess, mass2)


def _quantize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale each row of counts proportionally to positive integers that sum to at most `total`."""
    remaining = total - counts.shape[-1]
    return (1 + counts * remaining // counts.sum(axis=-1, keepdims=True)).astype(
        np.int32
    )


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of ids as one block. Ids must be below `ID_LIMIT`."""
    id_limit = int(ids.max()) + 1
    if id_limit > ID_LIMIT:
        raise ValueError(f"id {id_limit - 1} is not below {ID_LIMIT}")
    n_lanes = ceil(len(ids) / LANE_IDS)
    ids_by_step = (
        np.pad(ids, (0, -len(ids) % n_lanes))
        .reshape(n_lanes, -1)
        .T.astype(np.int32, order="C")
    )

    model = _Mixture(id_limit, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_WIDTH)
    words = np.full((len(ids_by_step) + 2, n_lanes), -1)
    for step_ids, step_words in zip(ids_by_step, words):
        cum_prob, prob = model.interval(step_ids)
        scale = width >> _PROBABILITY_BITS
        low += scale * cum_prob
        width = scale * prob
        renorm_lanes = np.flatnonzero(width < _LEAST_WIDTH)
        renorm_low = low[renorm_lanes]
        step_words[renorm_lanes] = renorm_low >> _REST_BITS
        low[renorm_lanes] = (renorm_low & (_LEAST_WIDTH - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.advance(step_ids)
    words[-2:] = low >> _REST_BITS, (low & (_LEAST_WIDTH - 1)) << _SPARE_BITS

    is_emitted = words.T >= 0
    code = words.T[is_emitted]
    while (carries := code >> _WORD_BITS).any():
        code &= (1 << _WORD_BITS) - 1
        code[:-1] += carries[1:]
    header = _HEADER.pack(
        MAGIC, len(ids), n_lanes, id_limit, zlib.crc32(ids.astype("<u4"))
    )
    body = (
        header
        + is_emitted.sum(axis=1).astype("<u2").tobytes()
        + code.astype("<u4").tobytes()
    )
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids, verifying the checksums of both its bytes and the decoded ids."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(MAGIC) or _TRAILER.pack(zlib.crc32(body)) != trailer:
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, n_ids, n_lanes, id_limit, checksum = _HEADER.unpack_from(body)
    sizes = np.frombuffer(body, "<u2", n_lanes, _HEADER.size)
    code = np.frombuffer(body, "<u4", offset=_HEADER.size + sizes.nbytes).astype(
        np.int64
    )
    # The interval ends two bits before a word boundary, so each refill spans two code words.
    refill = (code[:-1] & ((1 << _SPARE_BITS) - 1)) << _REST_BITS | code[
        1:
    ] >> _SPARE_BITS

    model = _Mixture(id_limit, n_lanes)
    cursor = lengths_to_offsets(sizes)[:-1]
    offset = (code[cursor] >> _SPARE_BITS) << _WORD_BITS | refill[cursor]
    width = np.full(n_lanes, _FULL_WIDTH)
    ids_by_step = np.empty((ceil(n_ids / n_lanes), n_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = width >> _PROBABILITY_BITS
        step_ids[:] = model.locate((offset // scale).astype(np.int32))
        cum_prob, prob = model.interval(step_ids)
        offset -= scale * cum_prob
        width = scale * prob
        renorm_lanes = np.flatnonzero(width < _LEAST_WIDTH)
        cursor[renorm_lanes] += 1
        offset[renorm_lanes] = (
            offset[renorm_lanes] << _WORD_BITS | refill[cursor[renorm_lanes]]
        )
        width[renorm_lanes] <<= _WORD_BITS
        model.advance(step_ids)

    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "the ids decoded from a token block do not match their checksum"
        )
    return ids
