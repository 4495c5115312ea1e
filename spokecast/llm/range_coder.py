"""Adaptive context-mixing range coder for a single block of token ids.

Each id is coded using a weighted mixture of three models: the running frequencies of all ids
(order 0), the id that usually follows the previous one (order 1), and the id that usually follows
the previous two (order 2). The mixing weights are learned online, separately for each combination
of predictor confidence levels. The decoder replays the same updates, so no model is stored, and
every block starts with a fresh model.

The block is split into lanes that share the model and advance in lockstep, vectorized across all
lanes. Each lane has its own 48-bit coding interval, which is emitted as 24-bit digits.
"""

import struct
import zlib

import numpy as np

from spokecast.llm.words import sizes_to_offsets

_IDS_PER_LANE = 512
_DIGIT_BITS = 24
_RADIX = 1 << _DIGIT_BITS
_FREQUENCY_BITS = 18
_WEIGHT_TOTAL = 1 << (_DIGIT_BITS - _FREQUENCY_BITS)
_PAIR_BITS = 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REFRESH_STEPS = 64
# Header fields: id count, distinct id count, and byte length of the table that follows.
_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def encode(ids: np.ndarray) -> bytes:
    """Compress an array of non-negative ids with at most 2**18 distinct values."""
    if not len(ids):
        return struct.pack(_HEADER_FORMAT, 0, 0, 0)
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    if len(alphabet) > 1 << _FREQUENCY_BITS:
        raise ValueError(
            f"a block may hold {1 << _FREQUENCY_BITS} distinct ids; use smaller blocks"
        )
    n_steps, n_lanes = _compute_lane_shape(len(ids))
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    ids_by_step = (
        np.pad(ids, (0, n_steps * n_lanes - len(ids)), "edge")
        .reshape(n_lanes, n_steps)
        .T
    )
    model = _MixtureModel(len(alphabet), n_lanes)
    encoder = _RangeEncoder(n_steps, n_lanes)
    for step_ids in ids_by_step:
        symbols = id_to_symbol.take(step_ids)
        encoder.narrow(*model.observe(symbols))
    digits, lane_sizes = encoder.finish()
    table = zlib.compress(
        np.concatenate((np.diff(alphabet, prepend=0), lane_sizes))
        .astype("<u4")
        .tobytes(),
        1,
    )
    packed = digits.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return (
        struct.pack(_HEADER_FORMAT, len(ids), len(alphabet), len(table))
        + table
        + packed.tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` into little-endian unsigned 32-bit ids."""
    n_ids, alphabet_size, table_bytes = struct.unpack_from(_HEADER_FORMAT, encoded)
    if not n_ids:
        return np.zeros(0, "<u4")
    payload_offset = _HEADER_BYTES + table_bytes
    table = np.frombuffer(zlib.decompress(encoded[_HEADER_BYTES:payload_offset]), "<u4")
    alphabet = np.cumsum(table[:alphabet_size], dtype="<u4")
    lane_sizes = table[alphabet_size:]
    digits = (
        np.ndarray(int(lane_sizes.sum()), "<u4", encoded, payload_offset - 1, (3,)) >> 8
    )
    n_steps, n_lanes = _compute_lane_shape(n_ids)
    model = _MixtureModel(alphabet_size, n_lanes)
    decoder = _RangeDecoder(digits, lane_sizes)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for step_ids in ids_by_step:
        symbols = model.symbols_at(decoder.points())
        decoder.narrow(*model.observe(symbols))
        step_ids[:] = alphabet.take(symbols)
    return ids_by_step.T.ravel()[:n_ids]


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the step and lane counts. Both are odd to avoid cache conflicts when transposing the ids."""
    n_lanes = -(-n_ids // _IDS_PER_LANE) | 1
    return -(-n_ids // n_lanes) | 1, n_lanes


class _NextSymbolPredictor:
    """Predicts one symbol per context. A hit raises its confidence; a miss at zero confidence replaces it."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.symbols, self.confidence = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        delta = (
            np.minimum(self.confidence + 3 * is_hit - 1, _MAX_CONFIDENCE)
            - self.confidence
        )
        entries = self._entries + delta
        entries += (self.confidence + delta < 0) * (
            (symbols << _CONFIDENCE_BITS) - entries
        )
        self._table[self._contexts] = entries


class _MixtureModel:
    """Mixture of the scaled order-0 distribution and a point mass on each predicted symbol."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.ones(alphabet_size, np.int64)
        self._order1 = _NextSymbolPredictor(alphabet_size)
        self._order2 = _NextSymbolPredictor(1 << _PAIR_BITS)
        # Hit counts per pair of confidence levels: neither predictor, order 1 only, order 2 only, both.
        self._outcomes = np.ones(((_MAX_CONFIDENCE + 1) ** 2, 4), np.int64)
        self._previous = np.zeros(n_lanes, np.int32)
        self._step = 0
        self._new_symbols = []
        self._new_outcomes = []
        self._refresh()
        self._predict(self._previous)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        pred1 = self._order1.symbols
        pred2 = self._order2.symbols
        offset1 = (
            points
            - self._scale * self._starts.take(pred1)
            - self._spike2 * (pred2 < pred1)
        )
        offset2 = (
            points
            - self._scale * self._starts.take(pred2)
            - self._spike1 * (pred2 >= pred1)
        )
        spike_mass = np.minimum(np.maximum(offset1, 0), self._spike1) + np.minimum(
            np.maximum(offset2, 0), self._spike2
        )
        return self._symbol_at.take(
            ((points - spike_mass) / self._scale).astype(np.intp)
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and size, then update the model and predict the next symbols."""
        pred1 = self._order1.symbols
        pred2 = self._order2.symbols
        hit1 = (symbols == pred1).astype(np.int32)
        hit2 = (symbols == pred2).astype(np.int32)
        sizes = (
            self._scale * self._sizes.take(symbols)
            + self._spike1 * hit1
            + self._spike2 * hit2
        )
        starts = self._scale * self._starts.take(symbols)
        starts += self._spike1 * (symbols > pred1) + self._spike2 * (symbols > pred2)
        self._order1.learn(symbols, hit1)
        self._order2.learn(symbols, hit2)
        self._new_symbols.append(symbols)
        self._new_outcomes.append(4 * self._states + 2 * hit2 + hit1)
        self._step += 1
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._refresh()
        self._predict(symbols)
        return starts, sizes

    def _predict(self, symbols: np.ndarray) -> None:
        pair_hashes = (
            self._previous.view(np.uint32) * np.uint32(0x2F0B4C47)
            + symbols.view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        self._previous = symbols
        self._order1.look_up(symbols)
        self._order2.look_up(pair_hashes >> (32 - _PAIR_BITS))
        self._states = (
            self._order2.confidence << _CONFIDENCE_BITS
        ) + self._order1.confidence
        weights = self._weights.take(self._states)
        weight1, weight2 = weights & 0xFF, weights >> 8
        self._scale = _WEIGHT_TOTAL - weight1 - weight2
        self._spike1, self._spike2 = (
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )

    def _refresh(self) -> None:
        """Recompute the order-0 intervals and mixing weights, using integers for cross-platform determinism."""
        for totals, pending in (
            (self._counts, self._new_symbols),
            (self._outcomes.ravel(), self._new_outcomes),
        ):
            while pending:
                np.add.at(totals, pending.pop(), 1)
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._sizes = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._symbol_at = None
        _, only1, only2, both = self._outcomes.T
        n_observed = self._outcomes.sum(axis=1)
        weight1 = _WEIGHT_TOTAL * only1 // n_observed
        weight2 = _WEIGHT_TOTAL * (only2 + both) // n_observed
        self._weights = (weight1 + (weight2 << 8)).astype(np.int32)


class _RangeEncoder:
    """Tracks each lane's interval during encoding. Digits may overflow; ``finish`` propagates the carries."""

    def __init__(self, n_steps: int, n_lanes: int):
        self._low = np.zeros(n_lanes, np.int64)
        self._width = np.full(n_lanes, _RADIX * _RADIX - 1)
        self._digits = np.zeros((n_steps + 2, n_lanes), np.int32)
        self._next = np.arange(n_lanes)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        unit = self._width >> _DIGIT_BITS
        self._low += unit * starts
        self._width = unit * sizes
        renorm_lanes = np.flatnonzero(self._width < _RADIX)
        self._width[renorm_lanes] = self._width.take(renorm_lanes) << _DIGIT_BITS
        self._emit(renorm_lanes)

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the digits in lane order, along with each lane's digit count."""
        n_lanes = len(self._low)
        for _ in range(2):
            self._emit(np.arange(n_lanes))
        lane_sizes = self._next // n_lanes
        digits = self._digits[: lane_sizes.max()]
        for position in range(len(digits) - 1, 0, -1):
            digits[position - 1] += digits[position] >> _DIGIT_BITS
        return (
            digits.T[np.arange(len(digits)) < lane_sizes[:, None]] & (_RADIX - 1),
            lane_sizes,
        )

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low.take(lanes)
        positions = self._next.take(lanes)
        self._digits.ravel()[positions] = (low >> _DIGIT_BITS).astype(np.int32)
        self._low[lanes] = (low & (_RADIX - 1)) << _DIGIT_BITS
        self._next[lanes] = positions + len(self._low)


class _RangeDecoder:
    """Tracks each lane's interval during decoding, along with the code value's offset from its lower bound."""

    def __init__(self, digits: np.ndarray, lane_sizes: np.ndarray):
        lane_starts = sizes_to_offsets(lane_sizes)[:-1]
        self._digits, self._next = digits, lane_starts + 2
        self._offset = (digits[lane_starts].astype(np.int64) << _DIGIT_BITS) + digits[
            lane_starts + 1
        ]
        self._unit = np.full(len(lane_starts), _RADIX - 1)

    def points(self) -> np.ndarray:
        # Truncated floating-point division gives the exact floor because both operands fit in 48 bits.
        return (self._offset / self._unit).astype(np.int32)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._offset -= self._unit * starts
        width = self._unit * sizes
        renorm_lanes = np.flatnonzero(width < _RADIX)
        positions = self._next.take(renorm_lanes)
        self._offset[renorm_lanes] = (
            self._offset.take(renorm_lanes) << _DIGIT_BITS
        ) + self._digits.take(positions)
        self._next[renorm_lanes] = positions + 1
        self._unit = width >> _DIGIT_BITS
        self._unit[renorm_lanes] = width.take(renorm_lanes)
