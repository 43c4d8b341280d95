"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np


def lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending positions in ``left`` of one longest common subsequence of ``left`` and ``right``."""
    common_values = set(left) & set(right)
    positions = [
        position for position, value in enumerate(left) if value in common_values
    ]
    matches = _align(
        [left[position] for position in positions],
        [value for value in right if value in common_values],
    )
    return [positions[position] for position in matches]


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    inner_matches = _split_and_align(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + position for position in inner_matches),
        *range(len(left) - suffix_len, len(left)),
    ]


def _split_and_align(left: list[int], right: list[int]) -> list[int]:
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid, right_array = len(left) // 2, np.array(right)
    split = int(
        np.argmax(
            _lcs_prefix_lengths(left[:mid], right_array)
            + _lcs_prefix_lengths(left[mid:][::-1], right_array[::-1])[::-1]
        )
    )
    return _align(left[:mid], right[:split]) + [
        mid + position for position in _align(left[mid:], right[split:])
    ]


def _lcs_prefix_lengths(left: list[int], right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value)), out=lengths[1:]
        )
    return lengths
