"""Vectorised logistic context mixing (Mahoney, 2005) for bitwise prediction of short byte strings.

Each string is a *unit*: its first ``CONTEXT_BYTES`` bytes are context, and the rest are predicted bit by bit.
Four predictors hash the previous 1 to 4 bytes, plus the known bits of the current byte, to a slot that counts zeros
and ones. A mixer sums the predictors' log odds using weights selected by a gate, and an adaptive probability map
(APM) refines the result. The mixer and APM are trained online, and learner states are merged by addition.

The fifth predictor uses the unit's full prefix as its context. The number of prefixes grows with the vocabulary, so
their counts are passed in with each unit as *branch counts* instead of being stored in a table. Each predicted byte
has ``BRANCH_COUNTS_PER_BYTE`` 32-bit floats: how often its prefix was followed by a byte that first differs in
bit 0, ..., 7, and how often by the same byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reviewscope.llm.batches import (
    chunk_bounds,
    offsets_and_bytes,
    sizes_to_offsets,
    positions_in_runs,
    splitmix64,
)

CONTEXT_BYTES = 4
SPACE = ord(" ")
BRANCH_COUNTS_PER_BYTE = 9
# Maximum log2 table sizes for context orders 1 to 4: 15 MB of counts in total.
MAX_SLOT_BITS = (16, 18, 19, 20)

_NUM_INPUTS = len(MAX_SLOT_BITS) + 2
_PSEUDO_COUNT = np.float32(0.4)
# The gate is selected by the longest context's frequency, the bit position, and whether the unit starts a word.
_NUM_CONFIDENCE_LEVELS = 16
_NUM_GATES = _NUM_CONFIDENCE_LEVELS * 8 * 2
# The APM has one cell per partial byte and integer logit, up to this magnitude.
_APM_MAX_LOGIT = 16
_APM_CELLS = 256 * (2 * _APM_MAX_LOGIT + 1)
_STEP_BYTES = 8192


@dataclass(frozen=True)
class BitBatch:
    """A batch of bits, eight per entry of ``unit``, with their ``slots`` in each predictor's table.

    ``span`` is the batch's slice of all predicted bytes.
    """

    span: slice
    unit: np.ndarray
    value: np.ndarray
    partial_byte: np.ndarray
    situation: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True)
class Predictors:
    """The layout of the predictors' hash tables, stored contiguously in one array of slots."""

    slot_bits: tuple[int, ...]

    @classmethod
    def sized_for(
        cls, unit_bytes: int, max_slot_bits: tuple[int, ...] = MAX_SLOT_BITS
    ) -> "Predictors":
        """Size the tables to fit every bit of ``unit_bytes`` bytes of distinct units, capped by ``max_slot_bits``."""
        return cls(
            tuple(
                min(limit, max(16 * unit_bytes, 4096).bit_length())
                for limit in max_slot_bits
            )
        )

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(
            np.array([(1 << bits) + 256 for bits in self.slot_bits])
        )

    def bits(
        self, units: pa.Array, first_step: int = _STEP_BYTES
    ) -> Iterator[BitBatch]:
        """Yield the predicted bits of ``units`` in batches that double from ``first_step`` bytes up to a fixed size."""
        batch_size = first_step
        bit_positions = np.arange(8)
        byte_offset = 0
        for chunk_start, chunk_end in chunk_bounds(
            units, 32 * _STEP_BYTES, row_bytes=0
        ):
            unit_indices, byte_values, is_word_start, base_slots = self._bytes(
                units[chunk_start:chunk_end]
            )
            start = 0
            while start < len(byte_values):
                rows = slice(start, start + batch_size)
                with_sentinel = byte_values[rows, None] + 256
                partial_byte = with_sentinel >> (8 - bit_positions)
                yield BitBatch(
                    span=slice(byte_offset, byte_offset + len(with_sentinel)),
                    unit=unit_indices[rows] + chunk_start,
                    value=((with_sentinel >> (7 - bit_positions)) & 1).ravel(),
                    partial_byte=partial_byte.ravel(),
                    situation=(8 * is_word_start[rows, None] + bit_positions).ravel(),
                    slots=(base_slots[:, rows, None] + partial_byte).reshape(
                        len(base_slots), -1
                    ),
                )
                start = start + batch_size
                batch_size = min(2 * batch_size, _STEP_BYTES)
                byte_offset = byte_offset + len(with_sentinel)

    def _bytes(
        self, units: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each predicted byte's unit index, value, unit word-start flag, and base slot in each table."""
        offsets, data = offsets_and_bytes(units)
        positions = positions_in_runs(np.diff(offsets))
        target_indices = np.flatnonzero(positions >= CONTEXT_BYTES)
        unit_indices = np.repeat(np.arange(len(units)), np.diff(offsets))[
            target_indices
        ]
        data_u64 = data.astype(np.uint64)
        contexts = [data_u64[target_indices - 1]]
        for order in range(2, CONTEXT_BYTES + 1):
            contexts.append(
                contexts[-1] << np.uint64(8) | data_u64[target_indices - order]
            )
        hashes = np.stack(
            [
                splitmix64(context) >> np.uint64(64 - bits)
                for context, bits in zip(contexts, self.slot_bits)
            ]
        )
        base_slots = hashes.astype(np.int64) + self.starts[:-1, None]
        return (
            unit_indices,
            data[target_indices].astype(np.int64),
            data[offsets[unit_indices] + CONTEXT_BYTES - 1] == SPACE,
            base_slots,
        )

    def count(
        self, counts: np.ndarray, units: pa.Array, occurrences: np.ndarray
    ) -> None:
        """Add the bits of ``units`` in place to ``counts``, which holds the zero and one counts for each slot."""
        for batch in self.bits(units):
            weights = np.repeat(occurrences[batch.unit], 8).astype(counts.dtype)
            for slots in batch.slots:
                np.add.at(counts.reshape(-1), 2 * slots + batch.value, weights)


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: ``log_odds`` per slot, mixer ``weights`` per gate, and ``shifts`` per APM cell."""

    slot_bits: tuple[int, ...]
    log_odds: np.ndarray
    weights: np.ndarray
    shifts: np.ndarray

    def code_lengths(self, units: pa.Array, branch_counts: pa.Array) -> np.ndarray:
        """Return the code length of each unit in bits."""
        lengths = np.zeros(len(units))
        branch_counts = _branch_count_matrix(branch_counts)
        for batch in Predictors(self.slot_bits).bits(units):
            zeros, ones = _prefix_bit_counts(batch, branch_counts)
            gates = _select_gates(batch, _confidence_level(zeros + ones))
            mixed_logits = _mix(
                self.weights,
                gates,
                np.vstack([self.log_odds[batch.slots], _log_odds(zeros, ones)]),
            )
            refined_logits = (
                mixed_logits + self.shifts[_apm_cell_indices(batch, mixed_logits)]
            )
            error_logits = np.where(batch.value, -refined_logits, refined_logits)
            nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            np.add.at(
                lengths, batch.unit, nats.reshape(-1, 8) @ np.full(8, 1 / np.log(2))
            )
        return lengths


class OnlineLearner:
    """Trains the mixer weights and the APM in one pass, with an online Newton step per mini-batch.

    Each bit is predicted from leave-one-out counts to avoid overfitting to contexts seen only once.
    """

    STATE_SIZES = (_NUM_GATES, _NUM_GATES * _NUM_INPUTS, _APM_CELLS, _APM_CELLS)
    _FIRST_WEIGHTS = (0.05, 0.1, 0.15, 0.25, 0.45, 0.0)
    _MAX_STEP = 0.25
    # The predictors are highly correlated, so an undamped step would overshoot in directions where they cancel out.
    _DAMPING = 0.05

    def __init__(self, predictors: Predictors, counts: np.ndarray):
        self.predictors, self.counts = predictors, counts
        self.weights = np.tile(self._FIRST_WEIGHTS, (_NUM_GATES, 1))
        self.curvature = np.tile(10 * np.eye(_NUM_INPUTS), (_NUM_GATES, 1, 1))
        self.shifts = np.zeros(_APM_CELLS)
        self.shift_curvature = np.full(_APM_CELLS, 4.0)

    def learn(
        self, units: pa.Array, branch_counts: pa.Array, occurrences: np.ndarray
    ) -> None:
        branch_counts = _branch_count_matrix(branch_counts)
        for batch in self.predictors.bits(units, first_step=64):
            targets = batch.value.astype(np.float32)
            sample_weights = np.repeat(occurrences[batch.unit], 8)
            slot_counts = self.counts.take(batch.slots, axis=0)
            zeros, ones = _prefix_bit_counts(batch, branch_counts)
            zeros = np.vstack([slot_counts[..., 0], zeros]) - (1 - targets)
            ones = np.vstack([slot_counts[..., 1], ones]) - targets
            inputs = _log_odds(zeros, ones)
            gates = _select_gates(batch, _confidence_level(zeros[-1] + ones[-1]))
            mixed_logits = _mix(self.weights, gates, inputs)
            self._update_weights(
                gates,
                inputs,
                *_gradient_and_curvature(targets, mixed_logits, sample_weights)
            )
            cells = _apm_cell_indices(batch, mixed_logits)
            self._update_map(
                cells,
                *_gradient_and_curvature(
                    targets,
                    mixed_logits + self.shifts.astype(np.float32)[cells],
                    sample_weights,
                )
            )

    def state(self) -> np.ndarray:
        """Return the learnt state as a vector that can be summed across learners for a curvature-weighted average."""
        bias_curvature = self.curvature[:, -1, -1:]
        parts = (
            bias_curvature,
            bias_curvature * self.weights,
            self.shift_curvature,
            self.shift_curvature * self.shifts,
        )
        return np.concatenate([part.ravel() for part in parts])

    def merged(self, state_sum: np.ndarray) -> ContextMixer:
        """Build a model from a sum of ``state`` vectors, using this learner's state as the prior."""
        split_indices = np.cumsum(self.STATE_SIZES[:-1])
        bias_curvature, weight_sums, shift_curvature, shift_sums = np.split(
            state_sum + self.state(), split_indices
        )
        zeros, ones = self.counts.T
        return ContextMixer(
            slot_bits=self.predictors.slot_bits,
            log_odds=_log_odds(zeros, ones),
            weights=weight_sums.reshape(_NUM_GATES, _NUM_INPUTS)
            / bias_curvature[:, None],
            shifts=(shift_sums / shift_curvature).astype(np.float32),
        )

    def _update_weights(
        self,
        gates: np.ndarray,
        inputs: np.ndarray,
        logit_gradient: np.ndarray,
        logit_curvature: np.ndarray,
    ) -> None:
        order = np.argsort(gates.astype(np.uint8), kind="stable")
        inputs = np.vstack([inputs.take(order, axis=1), np.ones(len(order))])
        logit_gradient = logit_gradient[order]
        logit_curvature = logit_curvature[order]
        gradient = np.zeros((_NUM_GATES, _NUM_INPUTS, 1))
        for gate, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(gates)).tolist())
        ):
            if start < end:
                gate_inputs = inputs[:, start:end]
                gradient[gate, :, 0] = gate_inputs @ logit_gradient[start:end]
                self.curvature[gate] += (
                    gate_inputs * logit_curvature[start:end]
                ) @ gate_inputs.T
        steps = np.linalg.solve(
            self.curvature * (1 + self._DAMPING * np.eye(_NUM_INPUTS)), gradient
        )[:, :, 0]
        self.weights += steps / np.maximum(
            np.abs(steps).max(axis=1, keepdims=True) / self._MAX_STEP, 1
        )

    def _update_map(
        self, cells: np.ndarray, logit_gradient: np.ndarray, logit_curvature: np.ndarray
    ) -> None:
        self.shift_curvature += np.bincount(cells, logit_curvature, _APM_CELLS)
        steps = np.bincount(cells, logit_gradient, _APM_CELLS) / self.shift_curvature
        self.shifts += steps.clip(-self._MAX_STEP, self._MAX_STEP)


def hash_prefix_contexts(units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each predicted byte's unit index, value, and a 64-bit hash of the preceding bytes in its unit."""
    offsets, data = offsets_and_bytes(units)
    positions = positions_in_runs(np.diff(offsets))
    target_indices = np.flatnonzero(positions >= CONTEXT_BYTES)
    unit_indices = np.repeat(np.arange(len(units)), np.diff(offsets))[target_indices]
    cumulative_hashes = np.cumsum(
        np.insert(splitmix64((data + (positions << 8)).astype(np.uint64)), 0, 0)
    )
    return (
        unit_indices,
        data[target_indices].astype(np.int64),
        (
            cumulative_hashes[target_indices] - cumulative_hashes[offsets[unit_indices]]
        ).view(np.int64),
    )


def _branch_count_matrix(branch_counts: pa.Array) -> np.ndarray:
    return (
        offsets_and_bytes(branch_counts)[1]
        .view(np.float32)
        .reshape(-1, BRANCH_COUNTS_PER_BYTE)
    )


def _prefix_bit_counts(
    batch: BitBatch, branch_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero and one counts for each bit's full-prefix context."""
    batch_counts = branch_counts[batch.span]
    mismatches = batch_counts[:, :-1].ravel()
    matches = np.cumsum(batch_counts[:, :0:-1], axis=1)[:, ::-1].ravel()
    return np.where(batch.value, mismatches, matches), np.where(
        batch.value, matches, mismatches
    )


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))


def _confidence_level(context_counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context_counts + 1), _NUM_CONFIDENCE_LEVELS - 1).astype(
        np.uint8
    )


def _select_gates(batch: BitBatch, confidence: np.ndarray) -> np.ndarray:
    return batch.situation * _NUM_CONFIDENCE_LEVELS + confidence


def _mix(weights: np.ndarray, gates: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    gate_weights = weights.T.astype(np.float32, order="C").take(gates, axis=1)
    return (gate_weights[:-1] * inputs).sum(axis=0) + gate_weights[-1]


def _apm_cell_indices(batch: BitBatch, mixed_logits: np.ndarray) -> np.ndarray:
    return (mixed_logits.clip(-_APM_MAX_LOGIT, _APM_MAX_LOGIT) + _APM_MAX_LOGIT).astype(
        np.int64
    ) * 256 + batch.partial_byte


def _gradient_and_curvature(
    targets: np.ndarray, log_odds: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient w.r.t. the log odds, and a curvature that stays large for confident errors."""
    probability = 1 / (1 + np.exp(-log_odds.clip(-30, 30)))
    error = targets - probability
    return (
        error * sample_weights,
        np.maximum(probability * (1 - probability), error * error) * sample_weights,
    )
