"""BagMinHash (Ertl, 2018): multiset signatures whose collision probability is the weighted Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reviewscope.llm.batches import (
    TokenisedTexts,
    dense_ids,
    sizes_to_offsets,
    positions_in_runs,
    splitmix64,
)

# Poisson processes stored as parallel arrays. Each covers weight levels low + 1 to low + width of one element
# in one bag. ``width`` is also its rate, ``time`` is its current point, and ``state`` is its PRNG state.
_Processes = dict[str, np.ndarray]

_WORD_HASH_MULTIPLIER = np.uint64(0x100000001B3)


def shingle_bags(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(bag, element, weight)`` arrays of text index, word shingle hash and frequency, ordered by text.

    Shingles are case-insensitive. A text with fewer than ``shingle_size`` words, including an empty text,
    produces a single shingle of all its words.
    """
    tokens = TokenisedTexts(texts)
    lowercase_words = pc.utf8_lower(tokens.distinct).cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64, len(lowercase_words)
    )
    padded_hashes = np.zeros(len(tokens.ids) + shingle_size * len(texts), np.uint64)
    padded_hashes[np.arange(len(tokens.ids)) + shingle_size * tokens.owner] = (
        word_hashes[tokens.ids]
    )

    shingle_counts = np.maximum(tokens.counts - shingle_size + 1, 1)
    bag_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = sizes_to_offsets(tokens.counts + shingle_size)[
        bag_ids
    ] + positions_in_runs(shingle_counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * _WORD_HASH_MULTIPLIER + padded_hashes[starts + offset]
        )

    element_ids = dense_ids(splitmix64(shingle_hashes) + bag_ids.astype(np.uint64))
    weights = np.bincount(element_ids)
    unique_indices = np.empty(len(weights), np.int64)
    unique_indices[element_ids] = np.arange(len(element_ids))
    return bag_ids[unique_indices], shingle_hashes[unique_indices], weights


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    size: int,
    seed: int = 1,
) -> np.ndarray:
    """Return one signature row of ``size`` values per bag. Bag ids start at 0; weights must be positive integers.

    Level l of an element is a rate-1 Poisson process that contributes to a bag if the element's weight is at least l.
    Each point is assigned to a random slot, and the signature keeps the earliest point per slot. Levels are
    grouped into ranges of size 1, 1, 2, 4, ..., which are bisected only as needed to locate a point. A process
    is pruned once its time exceeds every slot of its bag, so the cost is nearly independent of the weights.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    element_indices = np.repeat(np.arange(len(weights)), range_counts)
    range_indices = positions_in_runs(range_counts)
    low = (1 << range_indices) >> 1
    active = {
        "bag": bag_ids[element_indices],
        "weight": weights[element_indices],
        "low": low,
        "width": np.maximum(low, 1),
        "time": np.zeros(len(element_indices)),
        "state": splitmix64(elements + np.uint64(seed))[element_indices]
        + range_indices.astype(np.uint64),
    }
    _advance_processes(active)
    signatures = np.full((bag_ids.max(initial=-1) + 1, size), np.inf)
    max_slot_times = np.full(len(signatures), np.inf)
    while len(active["bag"]):
        siblings = _split_processes(active)
        candidate_times = np.where(
            active["low"] < active["weight"], active["time"], np.inf
        )
        slots = (
            (splitmix64(~active["state"]) >> np.uint64(32)).astype(np.int64) * size
        ) >> 32
        np.minimum.at(
            signatures.reshape(-1), active["bag"] * size + slots, candidate_times
        )
        active_bags = np.flatnonzero(np.bincount(active["bag"]))
        max_slot_times[active_bags] = signatures[active_bags].max(axis=1)

        _advance_processes(active)
        if siblings:
            active = {
                name: np.concatenate([part[name] for part in (active, *siblings)])
                for name in active
            }
        can_contribute = (active["low"] < active["weight"]) & (
            active["time"] < max_slot_times[active["bag"]]
        )
        active = _select_processes(active, np.flatnonzero(can_contribute))
    return signatures


def _select_processes(processes: _Processes, indices: np.ndarray) -> _Processes:
    return {name: values[indices] for name, values in processes.items()}


def _advance_processes(processes: _Processes) -> None:
    """Advance each process to its next point, in place."""
    processes["state"] = splitmix64(processes["state"])
    uniform = ((processes["state"] >> np.uint64(11)).astype(np.int64) + 1) * 2.0**-53
    processes["time"] = processes["time"] - np.log(uniform) / processes["width"]


def _split_processes(processes: _Processes) -> list[_Processes]:
    """Bisect each process in place down to the level containing its point, and return the sibling halves."""
    siblings = []
    indices = np.flatnonzero(processes["width"] > 1)
    while len(indices):
        processes["width"][indices] //= 2
        processes["state"][indices] = splitmix64(processes["state"][indices])
        sibling = _select_processes(processes, indices)
        in_upper_half = (sibling["state"] >> np.uint64(63)).astype(np.int64)
        processes["low"][indices] += in_upper_half * sibling["width"]
        sibling["low"] += (1 - in_upper_half) * sibling["width"]
        sibling["state"] += np.uint64(1)
        _advance_processes(sibling)
        siblings.append(sibling)
        indices = indices[sibling["width"] > 1]
    return siblings
