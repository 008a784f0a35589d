"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a mixture of three predictions:

- order 0: how often each id has occurred so far;
- order 1: the id that usually followed the previous id;
- order 2: the id that usually followed the previous two.

The mixture weights are also learned, separately for each confidence state. Blocks are coded
independently. For NumPy vectorisation, a block is split into lanes that advance in lockstep. Each
lane has its own range, and all lanes share one model. Only integers and exactly rounded operations
are used, so decoding is deterministic across machines.

Block layout, little-endian:

    header    "THR1", id count (8 bytes), lane count (4), alphabet bytes (4), CRC-32 of the ids (4)
    alphabet  zlib-compressed bitmap of the ids that occur
    heads     the first 8 bytes of each lane's code
    digits    the remaining code, 4 bytes at a time, in the order the decoder reads it
    checksum  CRC-32 of all preceding bytes (4)
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

_MAGIC = b"THR1"
_HEADER = struct.Struct("<4sQIII")

_IDS_PER_LANE = 256
_MAX_LANES = 4096

# Probabilities are in units of 2**-28. A range starts below 2**63 and is renormalised by one digit
# when it drops below 2**31.
_PROBABILITY_BITS = 28
_DIGIT_BITS = 32
_FULL_RANGE = 2**63 - 1
_LOW_RANGE = 2**31

_ORDER_0_TOTAL = 2**17
_ORDER_2_SLOTS = 2**17
_ORDER_2_STRIDE = 81_007

# A prediction packs an id with a confidence of 0 to 3 in the two low bits. A state encodes the
# confidences of both predictions and whether they agree.
_STATES = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def _ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids in the range 0 to 2**20."""
    is_present = np.bincount(ids) > 0
    n_lanes = min(len(ids) // _IDS_PER_LANE + 1, _MAX_LANES)
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    steps = np.resize(symbols, (n_lanes, _lane_length(len(ids), n_lanes))).T.copy()

    model = _MixtureModel(int(is_present.sum()), n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    shifts = []
    for step_symbols in steps:
        model.predict()
        cumulative, mass = model.interval(step_symbols)
        model.learn(step_symbols)
        unit = width >> _PROBABILITY_BITS
        low += unit * cumulative
        width = unit * mass
        renorm_lanes = np.flatnonzero(width < _LOW_RANGE)
        shifts.append((renorm_lanes, low[renorm_lanes]))
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _DIGIT_BITS

    # A lane's code is the sum of its increments between shifts. Propagate carries back to front.
    digits = []
    for renorm_lanes, increment in reversed(shifts):
        digits.append(low[renorm_lanes].astype("<u4"))
        low[renorm_lanes] = (low[renorm_lanes] >> _DIGIT_BITS) + increment

    alphabet = zlib.compress(np.packbits(is_present))
    header = _HEADER.pack(_MAGIC, len(ids), n_lanes, len(alphabet), _ids_crc32(ids))
    body = b"".join([header, alphabet, low.astype("<i8"), *reversed(digits)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` on a checksum mismatch."""
    body = memoryview(block)[:-4]
    if block[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError("the stored bytes do not match their checksum")
    _, n_ids, n_lanes, alphabet_bytes, checksum = _HEADER.unpack_from(body)
    code_offset = _HEADER.size + alphabet_bytes
    bitmap = np.frombuffer(zlib.decompress(body[_HEADER.size : code_offset]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)
    code = np.frombuffer(body, "<i8", n_lanes, code_offset).astype(np.int64)
    digits = np.frombuffer(body[code_offset + 8 * n_lanes :], "<u4")

    model = _MixtureModel(len(alphabet), n_lanes)
    width = np.full(n_lanes, _FULL_RANGE)
    steps = np.empty((_lane_length(n_ids, n_lanes), n_lanes), np.int32)
    for ids in steps:
        model.predict()
        unit = width >> _PROBABILITY_BITS
        step_symbols = model.symbols_at((code // unit).astype(np.int32))
        cumulative, mass = model.interval(step_symbols)
        model.learn(step_symbols)
        code -= unit * cumulative
        width = unit * mass
        renorm_lanes = np.flatnonzero(width < _LOW_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | digits[: len(renorm_lanes)]
        )
        width[renorm_lanes] <<= _DIGIT_BITS
        digits = digits[len(renorm_lanes) :]
        alphabet.take(step_symbols, out=ids)

    ids = steps.T.ravel()[:n_ids]
    if _ids_crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _lane_length(n_ids: int, n_lanes: int) -> int:
    """Return an odd lane length, since in-phase lanes on periodic ids can't learn from each other."""
    return -(-n_ids // n_lanes) | 1


class _ContextPredictor:
    """Predicts the next symbol for each context, with a confidence that decreases on misses."""

    def __init__(self, n_contexts: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, context: np.ndarray) -> None:
        self._context = context.astype(np.intp)
        entry = self._table.take(self._context)
        self.symbol, self.confidence = entry >> 2, entry & 3

    def learn(self, actual: np.ndarray) -> np.ndarray:
        """Update the table with the actual symbols; return 1 for each correctly predicted lane."""
        hit = _to_int_mask(self.symbol == actual)
        symbol = self.symbol + (actual - self.symbol) * _to_int_mask(
            self.confidence == 0
        )
        confidence = np.minimum(np.maximum(self.confidence + hit + hit - 1, 0), 3)
        self._table[self._context] = symbol << 2 | confidence
        return hit


def _to_int_mask(condition: np.ndarray) -> np.ndarray:
    return condition.astype(np.int32)


class _MixtureModel:
    """The mixture distribution of each lane's next symbol.

    Scales down the order-0 distribution and adds probability mass to the two predicted symbols.
    """

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._counts = np.zeros(alphabet_size, np.int64)
        self._order_1 = _ContextPredictor(alphabet_size)
        self._order_2 = _ContextPredictor(_ORDER_2_SLOTS)
        # Per-state counts of which prediction was correct: neither, order 1, order 2, or both.
        self._outcomes = np.tile([4, 1, 1, 0], _STATES)
        self._last = self._before_last = np.zeros(n_lanes, np.int32)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._reweigh()

    def predict(self) -> None:
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(
            (self._before_last * _ORDER_2_STRIDE + self._last) & (_ORDER_2_SLOTS - 1)
        )
        self._state = (
            8 * order_2.confidence
            + 2 * order_1.confidence
            + _to_int_mask(order_1.symbol == order_2.symbol)
        )
        self._scale, self._mass_1, self._mass_2 = self._weights.take(
            self._state, axis=1
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's exclusive cumulative probability and its probability mass."""
        cumulative, mass = self._scale * self._order_0.take(symbols, axis=1)
        for predictor, extra_mass in (
            (self._order_1, self._mass_1),
            (self._order_2, self._mass_2),
        ):
            cumulative += extra_mass * _to_int_mask(predictor.symbol < symbols)
            mass += extra_mass * _to_int_mask(predictor.symbol == symbols)
        return cumulative, mass

    def symbols_at(self, target: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain `target` by subtracting the extra masses."""
        cumulative, frequency = self._order_0
        symbol_1 = self._order_1.symbol
        symbol_2 = self._order_2.symbol
        offset_1 = (
            target
            - self._scale * cumulative.take(symbol_1)
            - self._mass_2 * _to_int_mask(symbol_2 < symbol_1)
        )
        offset_2 = (
            target
            - self._scale * cumulative.take(symbol_2)
            - self._mass_1 * _to_int_mask(symbol_1 <= symbol_2)
        )
        target = target - np.minimum(np.maximum(offset_1, 0), self._mass_1)
        target -= np.minimum(np.maximum(offset_2, 0), self._mass_2)
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(frequency), dtype=np.int32), frequency
            )
        return self._symbol_at.take(target // self._scale)

    def learn(self, symbols: np.ndarray) -> None:
        outcome = (
            4 * self._state
            + 2 * self._order_2.learn(symbols)
            + self._order_1.learn(symbols)
        )
        self._before_last, self._last = self._last, symbols
        self._recent.append((symbols, outcome))
        self._steps += 1
        # The statistics stabilise over time, so rebuild the tables at increasing intervals.
        if 3 * len(self._recent) >= self._steps or len(self._recent) == _IDS_PER_LANE:
            symbols, outcomes = map(np.concatenate, zip(*self._recent, strict=True))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
            self._recent.clear()
            self._reweigh()

    def _reweigh(self) -> None:
        n_seen = int(self._counts.sum())
        frequency = 1 + self._counts * min(4 * n_seen, _ORDER_0_TOTAL) // max(n_seen, 1)
        cumulative = lengths_to_offsets(frequency)
        self._order_0, self._symbol_at = (
            np.array([cumulative[:-1], frequency], np.int32),
            None,
        )

        # Keep the order-0 scale at 1 or more so that every symbol has a non-zero probability.
        free_mass = 2**_PROBABILITY_BITS - cumulative[-1]
        masses = (free_mass * self._guess_weights(frequency / cumulative[-1])).astype(
            np.int64
        )
        scale = 1 + (free_mass - masses.sum(axis=0)) // cumulative[-1]
        self._weights = np.array([scale, *masses], np.int32)

    def _guess_weights(self, order_0: np.ndarray) -> np.ndarray:
        """Return each predictor's per-state hit rate in excess of what order 0 expects."""
        if not self._steps:
            return np.zeros((2, _STATES))
        outcomes = self._outcomes.reshape(_STATES, 4)
        neither, only_1, only_2, both = outcomes.T / outcomes.sum(axis=1)
        symbol_1 = self._order_1.symbol
        symbol_2 = self._order_2.symbol
        lane_counts = np.maximum(np.bincount(self._state, minlength=_STATES), 1)
        baseline_1 = (
            np.bincount(
                self._state, order_0[symbol_1] * (symbol_1 != symbol_2), _STATES
            )
            / lane_counts
        )
        baseline_2 = np.bincount(self._state, order_0[symbol_2], _STATES) / lane_counts
        weight_0 = neither / np.maximum(1 - baseline_1 - baseline_2, neither)
        return np.maximum(
            [only_1 - weight_0 * baseline_1, only_2 + both - weight_0 * baseline_2], 0
        )
