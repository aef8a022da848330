"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# The character that represents a space in pieces.
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values and field numbers from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4

_TEXT_PIECE_KINDS = NORMAL, USER_DEFINED, BYTE


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding/decoding settings of a model file. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model, using the protobuf defaults for missing fields.

        Only unigram and BPE models with leading word boundary markers are supported.
        """
        model = _fields(content)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        if (
            algorithm not in (UNIGRAM, BPE)
            or trainer.get(_MARKER_AS_SUFFIX)
            or not model[_PIECES]
        ):
            raise ValueError(
                "Not a unigram or BPE SentencePiece model whose pieces start with their space"
            )
        return cls(
            pieces=tuple(map(_parse_piece, model[_PIECES])),
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer. Control pieces such as ``<s>`` in the input are plain text, not special tokens."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            normalizer_steps.append(
                normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), "")
            )
        if self.adds_prefix:
            normalizer_steps.append(normalizers.Prepend(" "))
        tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
        pre_tokenizer_steps = [
            pre_tokenizers.Metaspace(
                WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
            )
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literals such as "<0x41>", which the library would otherwise encode as byte pieces.
            pre_tokenizer_steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
        return tokenizer

    def encodes_word_by_word(self) -> bool:
        """Return whether encoding "a b" always gives the ids of "a" followed by the ids of "b"."""
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )
        return (
            self.adds_prefix
            and not spans_words
            and (self.squeezes_spaces or not self.character_map)
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text[3:5])
        return {CONTROL: b"", UNKNOWN: self.unknown_surface}.get(
            piece.kind, piece.text.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Control pieces are prefixed with a space so they never match the input, whose spaces are already markers.
        """
        vocab = [
            (text if kind in _TEXT_PIECE_KINDS else f" {text}", score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score, highest first.
        """
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        ranked = sorted(
            (piece for piece in self.pieces if piece.kind == NORMAL),
            key=lambda piece: -piece.score,
        )
        splits = (
            (piece.text[:pos], piece.text[pos:], piece)
            for piece in ranked
            for pos in range(1, len(piece.text))
        )
        merges = [
            (left, right, piece)
            for left, right, piece in splits
            if left in vocab and right in vocab
        ]
        # On tied scores SentencePiece merges the leftmost pair first, so prefer the longer left piece.
        merges.sort(key=lambda merge: (-merge[2].score, -len(merge[0])))
        unk_token = self.pieces[self.unknown_id].text
        pairs = [(left, right) for left, right, _ in merges]
        return models.BPE(
            vocab,
            pairs,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_singular_fields(message)
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_KIND, NORMAL))


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values by field number: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError("The model file is not a whole protocol buffer")
            value = message[offset : offset + length]
            offset = offset + length
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("The model file is not a whole protocol buffer")
