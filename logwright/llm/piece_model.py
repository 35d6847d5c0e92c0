"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Field numbers and model types from the SentencePiece protobuf schema, grouped by message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by token id, and its encoding settings."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a model. Raises ``ValueError`` unless it is a unigram or BPE model that marks word starts."""
        pieces = []
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        for field_number, value in _iter_fields(serialized):
            if field_number == _PIECES:
                piece = dict(_iter_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(
                        piece.get(_TEXT, b"").decode(),
                        score,
                        PieceType(piece.get(_KIND, PieceType.NORMAL)),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_iter_fields(value))
        trainer = specs[_TRAINER_SPEC]
        normalizer = specs[_NORMALIZER_SPEC]
        if not pieces or trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACE, True
        ):
            raise ValueError(
                "only models that put the metaspace marker before a word are supported"
            )
        return cls(
            pieces,
            is_unigram=trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespace=bool(
                normalizer.get(_REMOVE_EXTRA_WHITESPACE, True)
            ),
        )

    @property
    def spans_words(self) -> bool:
        """Whether any piece crosses a word boundary, which prevents encoding words independently."""
        return any(METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces)

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer, if any, to apply to the full text before the dummy prefix is added."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespace:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that replaces spaces in normalized text with ``METASPACE`` and splits it into pieces."""
        unk_id = next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )
        # Pre-tokenized text has no spaces, so a leading space stops a literal "<s>" from matching the reserved token.
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        tokens = [
            f" {piece.text}" if piece.kind in reserved_types else piece.text
            for piece in self.pieces
        ]
        if self.is_unigram:
            min_score = min(piece.score for piece in self.pieces)
            scores = [
                piece.score if piece.kind == PieceType.NORMAL else min_score
                for piece in self.pieces
            ]
            model = models.Unigram(
                list(zip(tokens, scores)), unk_id, self.byte_fallback
            )
        else:
            vocab = {token: token_id for token_id, token in enumerate(tokens)}
            fallback_options = {
                "unk_token": tokens[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            model = models.BPE(vocab, self._merges(), **fallback_options)
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            METASPACE, prepend_scheme="never", split=False
        )
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return special_surfaces.get(
            piece.kind, piece.text.replace(METASPACE, " ")
        ).encode()

    def _merges(self) -> list[tuple[str, str]]:
        """Return the BPE merges: all pairs of pieces that concatenate to another piece, highest score first.

        SentencePiece breaks ties by merging the leftmost pair, so it keeps extending the same piece.
        Preferring the longer left part reproduces this.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0]))
        )


def without_normalizer(serialized: bytes) -> bytes:
    """Return the model with normalization disabled. In protobuf, an appended field overrides an earlier one."""
    character_map = [_CHARACTER_MAP << 3 | _LENGTH_DELIMITED, 0]
    flags = [
        _ADD_DUMMY_PREFIX << 3 | _VARINT,
        False,
        _REMOVE_EXTRA_WHITESPACE << 3 | _VARINT,
        False,
    ]
    spec = bytes(character_map + flags)
    return (
        serialized
        + bytes([_NORMALIZER_SPEC << 3 | _LENGTH_DELIMITED, len(spec)])
        + spec
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _LENGTH_DELIMITED
                else (_FIXED_BYTES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("the model file is damaged")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("the model file is damaged")
