"""Parser for the vocabulary of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# SentencePiece whitespace marker.
SPACE = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, and the tokenization settings."""

    pieces: list[tuple[str, float, int]]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model, rejecting other types and user-defined or unused pieces."""
        pieces, sections = [], {}
        for field_number, value in _parse_protobuf_fields(serialized):
            fields = sections[field_number] = dict(_parse_protobuf_fields(value))
            if field_number == 1:
                (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
                pieces.append((fields[1].decode(), score, fields.get(3, NORMAL)))
        trainer_spec = sections.get(2, {})
        normalizer_spec = sections.get(3, {})
        model_type = trainer_spec.get(3, UNIGRAM)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(piece_type in (USER_DEFINED, UNUSED) for _, _, piece_type in pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(pieces, model_type == BPE, bool(normalizer_spec.get(3, True)))

    def ids_of(self, target_type: int) -> dict[str, int]:
        """Return a text-to-id mapping for the pieces of the given type."""
        return {
            text: piece_id
            for piece_id, (text, _, piece_type) in enumerate(self.pieces)
            if piece_type == target_type
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""
        special_surfaces = {CONTROL: "", UNKNOWN: " ⁇ "}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if piece_type == BYTE
                else special_surfaces.get(piece_type, text).replace(SPACE, " ").encode()
            )
            for text, _, piece_type in self.pieces
        ]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
