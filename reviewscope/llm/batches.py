"""Vectorised operations on the Arrow text batches that Spark passes to a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of very short texts also stay small.
_ROW_OVERHEAD_BYTES = 256


def chunk_bounds(
    strings: pa.Array,
    target_bytes: int = CHUNK_BYTES,
    row_bytes: int = _ROW_OVERHEAD_BYTES,
) -> list[tuple[int, int]]:
    """Return consecutive row ranges of about ``target_bytes`` each. Strings are never split across chunks."""
    sizes = (
        pc.fill_null(pc.binary_length(strings), 0).to_numpy().astype(np.int64)
        + row_bytes
    )
    bytes_per_chunk = sizes.sum() // max(round(sizes.sum() / target_bytes), 1) + 1
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // bytes_per_chunk, prepend=-1))
    return list(pairwise([*starts.tolist(), len(strings)]))


def normalise_string_array(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and cast to a string array with 32-bit offsets."""
    return pc.fill_null(texts, "").cast(pa.string())


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, treating nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(normalise_string_array(texts[start:end]))
            for texts in batches
            for start, end in chunk_bounds(texts)
        )
        release_memory()

    return F.arrow_udf(apply, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise hold it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of an array of non-null strings."""
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(len(strings) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def from_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``offsets`` and ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as dense, zero-based integer ids."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def count_characters(strings: pa.Array, characters: str) -> np.ndarray:
    """Count the occurrences of the given ASCII ``characters`` in each string."""
    offsets, data = offsets_and_bytes(strings)
    is_target_byte = np.isin(np.arange(256), list(characters.encode("ascii")))
    return np.diff(sizes_to_offsets(is_target_byte[data])[offsets])


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


class TokenisedTexts:
    """Non-null texts split on ASCII whitespace into dictionary-encoded words.

    Word ``i`` is ``distinct[ids[i]]`` and belongs to text ``owner[i]``; text ``t`` has ``counts[t]`` words.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = pc.dictionary_encode(tokens.flatten().filter(is_word))
        self.distinct = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.owner = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def total(self, values_by_word_id: np.ndarray) -> np.ndarray:
        """Sum the values of the words in each text, given one integer value per distinct word."""
        return np.diff(
            sizes_to_offsets(values_by_word_id[self.ids])[sizes_to_offsets(self.counts)]
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.counts))

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        starts = np.flatnonzero(
            positions_in_runs(self.counts) + ngram_size <= self.counts[self.owner]
        )
        ngram_ids = self.owner[starts]
        for offset in range(ngram_size):
            ngram_ids = dense_ids(
                ngram_ids * len(self.distinct) + self.ids[starts + offset]
            )
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_repeated = np.zeros(len(self.ids), bool)
        is_repeated[starts[:, None] + np.arange(ngram_size)] = True
        return is_repeated


def split_non_blank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines of non-null ``texts`` and the index of each line's source text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.and_not(
        pc.not_equal(lines.flatten(), ""), pc.ascii_is_space(lines.flatten())
    )
    return (
        lines.flatten().filter(is_non_blank),
        pc.list_parent_indices(lines).filter(is_non_blank).to_numpy(),
    )


def mark_duplicate_lines(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    keys = text_indices * len(lines) + pc.dictionary_encode(lines).indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
