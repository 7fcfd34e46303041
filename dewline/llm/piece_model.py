"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary and encoding settings. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model file. Raises ``ValueError`` if it is corrupt or not exactly convertible."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(content):
            if field_number == _PIECES:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL))
                )
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        kinds = {piece.kind for piece in pieces}
        if UNKNOWN not in kinds or trainer.get(_ALGORITHM, UNIGRAM) not in (
            UNIGRAM,
            BPE,
        ):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("only models that mark the start of a word are supported")
        return cls(
            pieces,
            trainer.get(_ALGORITHM, UNIGRAM),
            bool(trainer.get(_BYTE_FALLBACK)),
            normalizer.get(_CHARACTER_MAP, b""),
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    @property
    def splits_at_spaces(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the whole text."""
        has_multiword_pieces = any(
            MARKER in piece.text.lstrip(MARKER) for piece in self.pieces
        )
        may_leave_extra_spaces = self.character_map and not self.squeeze_spaces
        return (
            self.dummy_prefix
            and not has_multiword_pieces
            and not may_leave_extra_spaces
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same normaliser, word marker, scores and byte fallback.

        Input text is never encoded as a control piece.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {MARKER}]+\z"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARKER, "never", split=False)
        tokenizer.decoder = decoders.Sequence(
            [decoders.Metaspace(MARKER, "never"), decoders.ByteFallback()]
        )
        return tokenizer

    def _unigram(self) -> models.Model:
        # Penalise special pieces, or the library would match their names in the input text.
        penalty = 16 * min(-1.0, *(piece.score for piece in self.pieces))
        scores = [
            (p.text, p.score if p.kind == NORMAL else penalty) for p in self.pieces
        ]
        return models.Unigram(scores, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model with a merge for every two pieces that concatenate to a third.

        Merges are ranked by the merged piece's score. SentencePiece breaks ties by merging leftmost
        first, which keeps extending the same piece. Ranking longer left parts first replicates this.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in merges],
            cache_capacity=0,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field_number, value)`` pairs of a protobuf message."""
    stream = BytesIO(message)

    def read(size: int) -> bytes:
        if len(content := stream.read(size)) < size:
            raise ValueError("the model file is cut short")
        return content

    def read_varint() -> int:
        (byte,) = read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: read(8),
        2: lambda: read(read_varint()),
        5: lambda: read(4),
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("the model file is not a protobuf message")
        yield field_number, readers[wire_type]()
