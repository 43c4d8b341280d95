"""Read a SentencePiece model file and rebuild it for the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

WORD_START_MARKER = "▁"

# Enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``pieces``, ``scores`` and ``kinds`` (piece types) are indexed by token id."""

    proto: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialised ``ModelProto``. Raise ``ValueError`` if the model cannot be converted faithfully."""
        fields = list(_iter_protobuf_fields(proto))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            proto=proto,
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(3, NORMAL) for entry in entries),
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
        )
        marks_word_starts = normaliser_spec.get(5, True) and not trainer_spec.get(
            24, False
        )
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or not marks_word_starts
            or UNKNOWN not in model.kinds
        ):
            raise ValueError(
                "Only unigram and BPE models with an unknown piece and a leading space marker are supported"
            )
        if set(model.kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        return model

    @property
    def words_are_independent(self) -> bool:
        """Whether encoding word by word matches encoding the whole text, because no piece spans two words."""
        return self.adds_prefix and not any(
            WORD_START_MARKER in piece.lstrip(WORD_START_MARKER)
            for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface.encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(WORD_START_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent ``tokenizers`` pipeline. Literal control tokens in the input are encoded as plain text."""
        # Prefix special tokens with a space so they never match: normalised text contains no spaces.
        tokens = [
            f" {piece}" if kind in (UNKNOWN, CONTROL) else piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        tokenizer = Tokenizer(
            self._unigram(tokens) if self.algorithm == UNIGRAM else self._bpe(tokens)
        )
        normaliser_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            normaliser_steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|[ {WORD_START_MARKER}]+\z"), ""
                )
            )
        if self.adds_prefix:
            normaliser_steps.append(normalizers.Prepend(WORD_START_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normaliser_steps, normalizers.Replace(" ", WORD_START_MARKER)]
        )
        decoder_steps = [
            decoders.Replace(WORD_START_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.adds_prefix))]
        )
        return tokenizer

    def _unigram(self, tokens: list[str]) -> models.Unigram:
        # A byte token such as <0x41> has six characters and must score below any other segmentation of them.
        byte_score = 7 * min(*self.scores, -1.0)
        scores = [
            byte_score if kind == BYTE else score
            for score, kind in zip(self.scores, self.kinds)
        ]
        return models.Unigram(
            list(zip(tokens, scores)), self.kinds.index(UNKNOWN), self.byte_fallback
        )

    def _bpe(self, tokens: list[str]) -> models.BPE:
        """Build a BPE model, deriving the merges from the vocabulary because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score. On ties the leftmost
        pair merges first, which is the pair with the longest left piece.
        """
        scores = {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == NORMAL
        }
        splits = [
            (piece[:pos], piece[pos:])
            for piece in scores
            for pos in range(1, len(piece))
        ]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocabulary = {token: i for i, token in enumerate(tokens)}
        unk_token = tokens[self.kinds.index(UNKNOWN)]
        # Disable the library's cache: it is thread-local and outlives the tokenizer, so every task would leak one.
        return models.BPE(
            vocabulary,
            merges,
            cache_capacity=0,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` from a protobuf message. Varints are ints; all other values are bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}.get(tag & 7), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("This is not a SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("This is not a SentencePiece model")
