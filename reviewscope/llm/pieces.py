"""SentencePiece encoding and decoding on the ``tokenizers`` backend, checked against the ``sentencepiece`` library."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.batches import (
    chunk_bounds,
    from_bytes,
    offsets_and_bytes,
    sizes_to_offsets,
    normalise_string_array,
    release_memory,
)
from reviewscope.llm.piece_model import WORD_START_MARKER, PieceModel

_CALL_BYTES = 512 << 10
# Each task clears its cache of words and token ids once it exceeds this size.
_MEMORY_BYTES = 48 << 20
_DECODED_IDS = 256 << 10


def encode_pieces(
    docs: DataFrame, model: PieceModel, threads: int = 2, verify: bool = True
) -> DataFrame:
    """Tokenise each ``text`` in full and add ``ids`` (without BOS or EOS tokens), ``n_tokens`` and ``parity``.

    ``parity`` is true if the ``sentencepiece`` library produces the same ids for every word of the text, and null
    when ``verify`` is false. Each task encodes its batches on ``threads`` threads, which should match
    ``spark.task.cpus`` on a busy cluster. Null or empty text yields no ids. Returns one row per input row without
    a shuffle, overwriting any existing columns with these three names.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
            RAYON_NUM_THREADS=str(threads),
        )
        yield from Encoder(PieceModel(**broadcast_model.value), verify).encode_all(
            batches
        )
        release_memory()

    encoded = F.arrow_udf(encode, "ids array<int>, parity boolean")(
        F.make_valid_utf8("text")
    )
    n_tokens = F.size(encoded["ids"]).cast("long")
    return docs.withColumns(
        {"ids": encoded["ids"], "n_tokens": n_tokens, "parity": encoded["parity"]}
    )


def decode_pieces(df: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode the ``ids`` column and store the text in the column named by ``into``.

    Null arrays stay null, control pieces are dropped, and null or out-of-range ids decode as the unknown piece.
    Invalid UTF-8 becomes U+FFFD. As with any SentencePiece model, a literal U+2581 in the original decodes as a space.
    """
    has_space_prefix = [
        piece.startswith(WORD_START_MARKER)
        and (model.adds_prefix or model.squeezes_spaces)
        for piece in model.pieces
    ]
    surfaces = [*model.surfaces(), model.unknown_surface.encode()]
    # The second half of the lookup table holds the surface forms used at the start of a text.
    initial_surfaces = [
        surface[1:] if strip_prefix else surface
        for surface, strip_prefix in zip(surfaces, [*has_space_prefix, False])
    ]
    broadcast_surfaces = df.sparkSession.sparkContext.broadcast(
        pa.array(surfaces + initial_surfaces, pa.binary())
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
            for chunk_indices in np.split(
                np.arange(len(id_lists)),
                np.flatnonzero(np.diff(np.cumsum(lengths) // _DECODED_IDS)) + 1,
            ):
                yield _decode_id_lists(
                    id_lists.take(chunk_indices), broadcast_surfaces.value
                )
        release_memory()

    decoded = F.arrow_udf(decode, "binary")("ids").cast("string")
    return df.withColumn(into, F.when(F.isnotnull("ids"), F.make_valid_utf8(decoded)))


class Encoder:
    """Encodes texts in chunks, caching each distinct word's ids and parity result where the model allows it."""

    def __init__(self, model: PieceModel, verify: bool = True):
        self._tokenizer = model.tokenizer()
        self._original = (
            sentencepiece.SentencePieceProcessor(model_proto=model.proto)
            if verify
            else None
        )
        self._by_word = model.words_are_independent
        self._known = self._encode_strings(pa.array([], pa.string()))

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_bounds(texts):
                yield self.encode(normalise_string_array(texts[start:end]))
                release_memory()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return ``(ids, parity)`` for each text. Texts must be non-null."""
        words, word_offsets = (
            _split_at_word_starts(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        words = pc.dictionary_encode(words)
        encoded = (
            self._look_up(words.dictionary)
            .select(["ids", "differs"])
            .take(words.indices)
        )
        ids = pa.ListArray.from_arrays(
            encoded["ids"].offsets.take(word_offsets), encoded["ids"].values
        )
        parity = (
            np.diff(sizes_to_offsets(encoded["differs"].to_numpy())[word_offsets]) == 0
        )
        null_mask = np.full(len(texts), self._original is None)
        return pa.StructArray.from_arrays(
            [ids, pa.array(parity, mask=null_mask)], ["ids", "parity"]
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        if self._known.nbytes > _MEMORY_BYTES:
            self._known = self._known[:0]
        cache_indices = (
            pc.fill_null(pc.index_in(words, value_set=self._known["word"]), -1)
            .to_numpy()
            .copy()
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        new_batches = (
            self._encode_strings(cache_misses[start:end])
            for start, end in chunk_bounds(cache_misses, _CALL_BYTES, row_bytes=64)
        )
        self._known = pa.concat_batches([self._known, *new_batches])
        return self._known.take(cache_indices)

    def _encode_strings(self, words: pa.Array) -> pa.RecordBatch:
        strings = words.to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        expected_ids = (
            ids
            if self._original is None or not strings
            else self._original.encode(strings, num_threads=1)
        )
        mismatches = (
            np.zeros(len(ids), np.int8)
            if ids == expected_ids
            else np.array([a != b for a, b in zip(ids, expected_ids)], np.int8)
        )
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        id_lists = pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        )
        return pa.record_batch({"word": words, "ids": id_lists, "differs": mismatches})


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on the first space of each interior run of spaces. Return the words and per-text word offsets.

    The delimiter is dropped because the model prepends a space to every string it encodes.
    """
    offsets, data = offsets_and_bytes(texts)
    is_split = np.append(data == ord(" "), False)
    is_split[1:] &= (data != ord(" ")) & (data != WORD_START_MARKER.encode()[-1])
    is_split[offsets] = is_split[offsets - 1] = False
    split_positions = np.flatnonzero(is_split)
    splits_before = np.searchsorted(split_positions, offsets)
    word_starts = np.insert(
        split_positions - np.arange(len(split_positions)),
        splits_before,
        offsets - splits_before,
    )
    return from_bytes(word_starts, data[~is_split[:-1]]).view(
        pa.string()
    ), splits_before + np.arange(len(offsets))


def _decode_id_lists(id_lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    n_pieces = len(surfaces) // 2
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    ids = np.where((ids < 0) | (ids >= n_pieces), n_pieces - 1, ids)
    list_offsets = sizes_to_offsets(
        pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
    )
    non_empty_positions = np.append(
        np.flatnonzero((pc.binary_length(surfaces).to_numpy() > 0)[ids]), len(ids)
    )
    first_positions = non_empty_positions[
        np.searchsorted(non_empty_positions, list_offsets[:-1])
    ]
    ids[first_positions[first_positions < list_offsets[1:]]] += n_pieces
    byte_offsets, data = offsets_and_bytes(surfaces.take(ids))
    return from_bytes(byte_offsets[list_offsets], data)
