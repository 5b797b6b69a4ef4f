"""Block compression of token ids using a range coder and an adaptive context-mixing model.

A block is split into lanes of consecutive ids. The lanes advance in lockstep, each with its own
coder, and update one shared model after every step, so a step is just a few vectorized operations.
The model is reset per block and is integer-only, so blocks decode independently on any platform.

Block layout: the header, the coders' 32-bit words in decoding order, then a CRC-32 of both. The
header holds a second CRC-32, of the uncompressed ids. All integers are little-endian.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

# Magic bytes, number of ids, number of lanes, vocabulary size, checksum of the ids.
_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"TRC1"
# Flushing a lane costs eight bytes, which is about 1% overhead at this lane length.
_LANE_LENGTH = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_ORDER_2_BITS = 19
_ORDER_2_MULTIPLIER = 0x9E3779B1
_MAX_CONFIDENCE = 3
_WORD = 1 << 32

MAX_VOCABULARY = 1 << _FREQUENCY_BITS - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Mixes order-0 id frequencies with one prediction each from the order-1 and order-2 contexts.

    A prediction gains confidence on a hit, loses it on a miss, and is replaced on a miss at zero
    confidence. Mixing weights for the three orders are learned per state (both confidences and
    whether the predictions agree). An id's interval consists of the mass of the predictions that
    match it, followed by its share of the order-0 mass.
    """

    def __init__(self, vocab_size: int, lanes: int) -> None:
        self._vocabulary = vocab_size
        # Entries are prediction * 4 + confidence: order-1 contexts, then hashed order-2 contexts.
        self._table = np.zeros(vocab_size + (1 << _ORDER_2_BITS), np.int32)
        self._contexts = np.repeat([[0], [vocab_size]], lanes, axis=1)
        # Per-state counts of which prediction hit: neither, order 1 only, order 2 only, or both.
        self._outcomes = np.tile([8, 1, 1, 0], (32, 1))
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._counted_steps = 0
        self._set_frequencies()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size of each lane's id in the mixed distribution."""
        below = self._masses * (self._guesses < ids)
        equal = self._masses * (self._guesses == ids)
        order0 = self._intervals.take(ids, mode="wrap").view(np.int32)
        starts = self._weight * order0[::2] + below[0] + below[1]
        sizes = self._weight * order0[1::2] + equal[0] + equal[1]
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def id_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's cumulative frequency."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(self._vocabulary, dtype=np.int32), self._sizes
            )
        prediction_starts = self._weight * self._starts.take(self._guesses, mode="wrap")
        in_order = self._guesses[0] <= self._guesses[1]
        prediction_starts[0] += self._masses[1] * ~in_order
        prediction_starts[1] += self._masses[0] * in_order
        mass_below = np.minimum(
            np.maximum(cum_freqs - prediction_starts, 0), self._masses
        )
        slots = (cum_freqs - mass_below[0] - mass_below[1]) / self._weight
        return self._owners.take(slots.astype(np.int64), mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's observed id and predict the next one."""
        hits = (self._guesses == ids).view(np.int8)
        outcomes = 4 * self._states + hits[0] + 2 * hits[1]
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        confidences = self._confidences + 2 * hits - 1
        should_replace = (confidences < 0).view(np.int8)
        confidences += should_replace - (confidences > _MAX_CONFIDENCE).view(np.int8)
        predictions = self._guesses + (ids - self._guesses) * should_replace
        self._table.put(self._contexts, predictions << 2 | confidences, mode="wrap")

        context_hashes = (self._contexts[0] * _ORDER_2_MULTIPLIER >> 13) + ids
        self._contexts[1] = (
            context_hashes & (1 << _ORDER_2_BITS) - 1
        ) + self._vocabulary
        self._contexts[0] = ids
        self._uncounted.append(ids)
        if len(self._uncounted) > 2 * self._counted_steps:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
            self._counted_steps += len(self._uncounted)
            self._uncounted.clear()
            self._set_frequencies()
        self._predict()

    def _set_frequencies(self) -> None:
        smoothed_counts = 256 * self._counts + 1
        free_mass = (1 << _FREQUENCY_BITS) - self._vocabulary
        self._sizes = (1 + smoothed_counts * free_mass // smoothed_counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        # Pack start and size into one int64 so a single lookup fetches both.
        self._intervals = (
            np.column_stack([self._starts, self._sizes]).ravel().view(np.int64)
        )
        self._owners = None

    def _predict(self) -> None:
        entries = self._table.take(self._contexts, mode="wrap")
        self._guesses, self._confidences = (
            entries >> 2,
            entries.astype(np.int8) & _MAX_CONFIDENCE,
        )
        agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._states = 8 * self._confidences[0] + 2 * self._confidences[1] + agree
        neither, order1_only, order2_only, both = self._outcomes.T
        scaled_hits = np.array([order1_only, order2_only + both]) * (
            (1 << _WEIGHT_BITS) - 1
        )
        weights = (scaled_hits // (neither + order1_only + order2_only + both)).astype(
            np.int32
        )
        weights = weights.take(self._states, axis=1, mode="wrap")
        self._masses = weights << _FREQUENCY_BITS
        self._weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range ``[0, vocab_size)`` into a single block."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie below a vocabulary size of at most {MAX_VOCABULARY}"
        )
    lanes = len(ids) // _LANE_LENGTH + 1
    by_lane = np.pad(ids.astype(np.int32, copy=False), (0, -len(ids) % lanes)).reshape(
        lanes, -1
    )
    model = _ContextMixer(vocab_size, lanes)
    output = _OutputBuffer(lanes, by_lane.size)
    lows = np.zeros(lanes, np.uint64)
    ranges = np.full(lanes, _WORD * _WORD - 1, np.uint64)
    for step_ids in np.ascontiguousarray(by_lane.T):
        starts, sizes = model.interval(step_ids)
        scales = ranges >> _PROBABILITY_BITS
        lows += scales * starts
        ranges = scales * sizes
        renorm = np.flatnonzero(ranges < _WORD)
        lows[renorm] = output.shift(renorm, lows[renorm])
        ranges[renorm] <<= 32
        model.learn(step_ids)
    body = _HEADER.pack(
        _MAGIC, len(ids), lanes, vocab_size, _checksum(ids)
    ) + output.finish(lows)
    return body + crc32(body).to_bytes(4, "little")


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = block[:-4]
    stored_crc = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or crc32(body) != stored_crc:
        raise CorruptBlockError("the block does not match its checksum")
    _, n_ids, lanes, vocab_size, ids_crc = _HEADER.unpack_from(body)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size).astype(np.uint64)
    steps = np.empty((-(-n_ids // lanes), lanes), np.int32)
    model = _ContextMixer(vocab_size, lanes)
    offsets = words[:lanes] << 32 | words[lanes : 2 * lanes]
    words = words[2 * lanes :]
    ranges = np.full(lanes, _WORD * _WORD - 1, np.uint64)
    for step_ids in steps:
        scales = ranges >> _PROBABILITY_BITS
        step_ids[:] = model.id_at((offsets // scales).astype(np.int32))
        starts, sizes = model.interval(step_ids)
        offsets -= scales * starts
        ranges = scales * sizes
        renorm = np.flatnonzero(ranges < _WORD)
        offsets[renorm], words = (
            offsets[renorm] << 32 | words[: len(renorm)],
            words[len(renorm) :],
        )
        ranges[renorm] <<= 32
        model.learn(step_ids)
    ids = steps.T.ravel()[:n_ids]
    if _checksum(ids) != ids_crc:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


class _OutputBuffer:
    """Interleaved output of all lanes. Reserves slots two words ahead for decoder lookahead."""

    def __init__(self, lanes: int, most_words: int) -> None:
        self._words = np.zeros(most_words + 4 * lanes, "<u4")
        self._earlier = np.zeros(len(self._words), np.int32)
        self._earlier[lanes : 2 * lanes] = np.arange(lanes)
        self._last_reserved = np.arange(lanes, 2 * lanes)
        self._reserved = 2 * lanes
        self._lows_after_shift = np.zeros(lanes, np.uint64)
        self._overflows: list[np.ndarray] = []

    def shift(self, lanes: np.ndarray, lows: np.ndarray) -> np.ndarray:
        """Emit the upper 32 bits of the given lanes' ``lows`` and return the rest, shifted left."""
        last_slots = self._last_reserved[lanes]
        slots = self._earlier[last_slots]
        start = self._reserved
        self._words.put(slots, (lows >> 32).astype(np.uint32))
        self._overflows.append(slots[lows < self._lows_after_shift[lanes]])
        self._reserved += len(lanes)
        self._earlier[start : self._reserved] = last_slots
        self._last_reserved[lanes] = np.arange(start, self._reserved)
        self._lows_after_shift[lanes] = shifted_lows = lows << 32
        return shifted_lows

    def finish(self, lows: np.ndarray) -> bytes:
        """Flush all lanes, propagate carries to each lane's earlier words and return the bytes."""
        n_words = self._reserved
        lanes = np.arange(len(lows))
        self.shift(lanes, self.shift(lanes, lows))
        overflows = np.concatenate(self._overflows)
        while len(overflows):
            carry_slots = self._earlier[overflows]
            self._words[carry_slots] += 1
            overflows = carry_slots[self._words[carry_slots] == 0]
        return self._words[:n_words].tobytes()


def _checksum(ids: np.ndarray) -> int:
    return crc32(np.ascontiguousarray(ids, "<i4"))
