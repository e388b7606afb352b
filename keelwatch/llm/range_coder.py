"""Compress a block of token ids with an adaptive, context-mixing range coder.

Token probabilities mix three models: overall token frequency (order 0), and predictions from the
previous token (order 1) and the previous two (order 2). Mixing weights are learned for each pair of
confidence levels. The model is reset for every block, so blocks can be decoded independently.

A block is split into lanes of consecutive ids. Each lane has its own coder state, but all lanes
share the model and advance in lockstep, so each operation is vectorised over thousands of ids. All
results are exact integers, which makes decoding deterministic across platforms.

Layout (little-endian): the magic ``KWT1``, the CRC-32 of the rest of the block, the vocabulary
size, the id count and the CRC-32 of the ids (4 bytes each), each lane's initial code (8 bytes), and
then 32-bit words in the order the decoder consumes them.
"""

import math
import struct
import zlib

import numpy as np

_MAGIC = b"KWT1"
_CHECKSUM_PREFIX = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")

_IDS_PER_LANE = 512

# Probabilities are fixed-point: an 8-bit weight times a 20-bit frequency.
_WEIGHT_BITS = 8
_TOTAL_WEIGHT = 1 << _WEIGHT_BITS
_FREQUENCY_BITS = 20
_PROBABILITY_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
MAX_VOCABULARY = 1 << (_FREQUENCY_BITS - 1)

# A lane's range stays within these bounds. It is renormalised by one word when below the minimum.
_WORD_BITS = 32
_MIN_RANGE = 1 << 30
_FULL_RANGE = _MIN_RANGE << _WORD_BITS

# Each context entry packs the predicted id above a 4-bit confidence counter (+3 per hit, -1 per miss).
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_CONFIDENCE_PER_HIT = 3
_PAIR_CONTEXTS = 1 << 18
_PAIR_MULTIPLIER = 162_013

_REFRESH_STEPS = 128


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range ``[0, vocab_size)``."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError("an id lies outside the vocabulary")
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_lane = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(
        n_lanes, n_steps
    )

    model = _ProbabilityModel(vocab_size, n_lanes)
    ranges = np.full(n_lanes, _FULL_RANGE)
    range_updates = []
    for step_ids in np.ascontiguousarray(ids_by_lane.T, np.int32):
        start, width = model.interval(step_ids)
        scale = ranges >> _PROBABILITY_BITS
        ranges = scale * width
        range_updates.append((scale * start, _renormalise(ranges)))

    # The decoder subtracts each offset from its code and shifts in new words. Reversing those
    # operations from the last step yields the words it will read, with carries already propagated.
    codes, words = np.zeros(n_lanes, np.int64), []
    for offset, renormalised_lanes in reversed(range_updates):
        lane_codes = codes.take(renormalised_lanes)
        words.append(lane_codes.astype("<u4").tobytes())
        codes[renormalised_lanes] = lane_codes >> _WORD_BITS
        codes += offset

    header = _HEADER.pack(vocab_size, len(ids), _checksum(ids))
    body = b"".join([header, codes.astype("<i8").tobytes(), *reversed(words)])
    return _CHECKSUM_PREFIX.pack(_MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if its bytes or ids fail their checksum."""
    body = memoryview(block)[_CHECKSUM_PREFIX.size :]
    if len(body) < _HEADER.size or _CHECKSUM_PREFIX.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the block is damaged")
    vocab_size, n_ids, checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(n_ids)
    codes = np.frombuffer(body, "<i8", n_lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 8 * n_lanes)

    model = _ProbabilityModel(vocab_size, n_lanes)
    ranges = np.full(n_lanes, _FULL_RANGE)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        scale = ranges >> _PROBABILITY_BITS
        ids_by_step[step] = step_ids = model.id_at(_floor_divide(codes, scale))
        start, width = model.interval(step_ids)
        codes -= scale * start
        ranges = scale * width
        renormalised_lanes = _renormalise(ranges)
        codes[renormalised_lanes] = (
            codes.take(renormalised_lanes) << _WORD_BITS
            | words[: len(renormalised_lanes)]
        )
        words = words[len(renormalised_lanes) :]

    ids = ids_by_step.T.ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids are not those that were written")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, math.ceil(n_ids / _IDS_PER_LANE))
    return n_lanes, math.ceil(n_ids / n_lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _floor_divide(codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Compute ``codes // scales`` using faster float division, then correct any off-by-one error."""
    rounded = np.rint(codes / scales).astype(np.int32)
    return rounded - (rounded * scales > codes)


def _renormalise(ranges: np.ndarray) -> np.ndarray:
    """Shift ranges below ``_MIN_RANGE`` left by one word in place, and return their lane indices."""
    underflow_lanes = np.flatnonzero(ranges < _MIN_RANGE)
    ranges[underflow_lanes] <<= _WORD_BITS
    return underflow_lanes


class _ContextPredictor:
    """Predicts each context's next id (``guess``) from recent history, with a confidence (``trust``)."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._entries.take(self._contexts)
        self.guess, self.trust = entries >> _CONFIDENCE_BITS, entries & _MAX_CONFIDENCE

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Update confidences, replacing any prediction whose confidence drops below 1.

        If several lanes share a context, the last write wins.
        """
        confidence = np.minimum(
            self.trust + hit * (_CONFIDENCE_PER_HIT + 1) - 1, _MAX_CONFIDENCE
        )
        prediction = self.guess + (confidence < 1) * (ids - self.guess)
        self._entries[self._contexts] = prediction << _CONFIDENCE_BITS | np.maximum(
            confidence, 1
        )


class _ProbabilityModel:
    """Adaptive probability distribution over each lane's next token id.

    The cumulative range ``[0, 2 ** 28)`` is divided into one interval per id, in id order. Each
    width is proportional to the id's frequency, plus the weight of any predictor that predicts it.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.ones(((_MAX_CONFIDENCE + 1) ** 2, 4), np.int64)
        self._one = _ContextPredictor(vocab_size)
        self._two = _ContextPredictor(_PAIR_CONTEXTS)
        self._last = np.zeros(n_lanes, np.int32)
        self._steps = 0
        self._uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self._refresh()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, then update the model and advance one step."""
        order1, order2 = self._one, self._two
        base_weight, boost1, boost2 = self._weights
        hit1 = (ids == order1.guess).astype(np.int32)
        hit2 = (ids == order2.guess).astype(np.int32)
        start = base_weight * self._starts.take(ids)
        start += boost1 * (order1.guess < ids) + boost2 * (order2.guess < ids)
        width = (
            base_weight * self._frequencies.take(ids) + boost1 * hit1 + boost2 * hit2
        )

        order1.learn(ids, hit1)
        order2.learn(ids, hit2)
        self._uncounted.append((ids, self._situation * 4 + hit2 * 2 + hit1))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._count()
            self._refresh()
        self._predict(ids)
        return start, width

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each ``target`` value.

        Subtracts the predictors' probability mass, then looks up the id in the order-0 table.
        """
        prediction1 = self._one.guess
        prediction2 = self._two.guess
        base_weight, boost1, boost2 = self._weights
        offset1 = (
            target
            - base_weight * self._starts.take(prediction1)
            - boost2 * (prediction2 < prediction1)
        )
        offset2 = (
            target
            - base_weight * self._starts.take(prediction2)
            - boost1 * (prediction1 <= prediction2)
        )
        for offset, boost in ((offset1, boost1), (offset2, boost2)):
            target = target - np.minimum(np.maximum(offset, 0), boost)
        if self._id_of_slot is None:
            all_ids = np.arange(len(self._counts), dtype=np.int32)
            self._id_of_slot = np.repeat(all_ids, self._frequencies)
        return self._id_of_slot.take((target / base_weight).astype(np.intp))

    def _predict(self, ids: np.ndarray) -> None:
        self._one.look_up(ids)
        self._two.look_up((self._last * _PAIR_MULTIPLIER + ids) & (_PAIR_CONTEXTS - 1))
        self._last = ids
        self._situation = self._one.trust << _CONFIDENCE_BITS | self._two.trust
        packed_weights = self._guess_weights.take(self._situation)
        weight1 = packed_weights >> _WEIGHT_BITS
        weight2 = packed_weights & (_TOTAL_WEIGHT - 1)
        self._weights = (
            _TOTAL_WEIGHT - weight1 - weight2,
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )

    def _count(self) -> None:
        ids, outcomes = map(np.concatenate, zip(*self._uncounted))
        self._uncounted.clear()
        self._counts += np.bincount(ids, minlength=len(self._counts))
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )

    def _refresh(self) -> None:
        """Recompute frequencies and mixing weights from the counts, keeping every probability nonzero."""
        free_slots = (1 << _FREQUENCY_BITS) - len(self._counts)
        counts = self._counts if self._steps else np.ones_like(self._counts)
        self._frequencies = (1 + counts * free_slots // counts.sum()).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._id_of_slot = None

        _, order1_only, order2_only, both_hit = self._outcomes.T
        totals = self._outcomes.sum(axis=1)
        weight1, weight2 = (
            hits * (_TOTAL_WEIGHT - 1) // totals
            for hits in (order1_only, order2_only + both_hit)
        )
        self._guess_weights = (weight1 << _WEIGHT_BITS | weight2).astype(np.int32)
