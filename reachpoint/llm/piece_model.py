"""Parse a SentencePiece model protobuf and convert it for the `tokenizers` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Enum values and field numbers of the public SentencePiece model format.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARSMAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}

# Splitting here stops a unigram model from matching literal text such as <0x41> as a byte piece.
_BYTE_TOKEN_SPLIT_PATTERN = "(?<=<)0(?=x[0-9A-F]{2}>)"


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed to encode and decode. A piece's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> Self:
        """Parse a unigram or BPE model, rejecting features that cannot be converted correctly."""
        fields = list(_fields(proto))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value for field_number, value in fields if field_number == spec
                    )
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        model = cls(
            pieces=tuple(
                _parse_piece(value)
                for field_number, value in fields
                if field_number == _PIECES
            ),
            algorithm=trainer.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(_CHARSMAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespaces=bool(
                normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)
            ),
        )
        kinds = {piece.kind for piece in model.pieces}
        if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in kinds:
            raise ValueError("not a SentencePiece unigram or BPE model")
        if kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACES, True
        ):
            raise ValueError(
                f"only models that start words with {METASPACE} are supported"
            )
        return model

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same ids. Control tokens in the input encode as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        )
        if self.remove_extra_whitespaces:
            normalizer_steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            normalizer_steps.append(
                normalizers.Replace(Regex(rf"\A |[ {METASPACE}]+\z"), "")
            )
        if self.add_dummy_prefix:
            normalizer_steps.append(normalizers.Prepend(" "))
        tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
        pre_tokenizer_steps = [
            pre_tokenizers.Metaspace(METASPACE, "never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            pre_tokenizer_steps.append(
                pre_tokenizers.Split(
                    Regex(_BYTE_TOKEN_SPLIT_PATTERN), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the UTF-8 bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        return special_surfaces.get(
            piece.kind, piece.text.replace(METASPACE, " ")
        ).encode()

    def encodes_words_alone(self) -> bool:
        """Return whether text can be split at a space between words without changing its pieces.

        Always false for unigram models: scores accumulate across the text, and floating-point
        rounding of that sum breaks ties.
        """
        spans_words = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        return self.algorithm == BPE and self.add_dummy_prefix and not spans_words

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Control pieces are prefixed with a space so they never match the input, whose spaces have
        already been replaced with METASPACE.
        """
        min_score = min(piece.score for piece in self.pieces if piece.kind == NORMAL)
        vocab = [
            (
                text if kind in (NORMAL, BYTE) else f" {text}",
                score if kind == NORMAL else min_score,
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary because the file stores none.

        Any two pieces that concatenate to a third form a merge, ranked by descending score.
        SentencePiece breaks ties by merging the leftmost pair, which repeatedly extends the left
        piece. Ranking merges with a longer left side first has the same effect.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split_index], text[split_index:])
            for text in scores
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_TYPE, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = _FIXED_BYTES.get(wire_type)
            if wire_type == _LENGTH_DELIMITED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("not a whole protobuf message")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a whole protobuf message")
