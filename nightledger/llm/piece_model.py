"""SentencePiece normalisation, reimplemented to track the source offset of every output byte."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from nightledger.llm.arrays import concat_ranges

# Protobuf field numbers for the model's top-level sections and their nested settings.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4

# A serialised normaliser spec with an empty character map, no dummy prefix and no space removal.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

SPACE_MARK = "▁"
_SPACE = ord(" ")


class _AlignedBytes(NamedTuple):
    """Output bytes, their source offsets, and the offset of the first deleted source byte."""

    data: np.ndarray
    origins: np.ndarray
    first_deleted: int


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie, then null-terminated replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & (1 << 31 | 0xFF)
        self._children = np.arange(len(units)) ^ (units >> 10) << (
            (units & 1 << 9) >> 6
        )
        self._ends_rule = units & 1 << 8 > 0
        self._values = units & (1 << 31) - 1
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, text: np.ndarray) -> _AlignedBytes:
        """Apply the replacement rules from left to right, using longest-prefix matching."""
        starts = np.flatnonzero(text & 0xC0 != 0x80)
        rule_ends, replacements = self._longest_rules(text, starts)
        has_rule = rule_ends > 0
        keep_mask = np.ones(len(text), bool)
        last_end = 0
        for start, end in zip(starts[has_rule].tolist(), rule_ends[has_rule].tolist()):
            if start >= last_end:
                keep_mask[start + 1 : end], last_end = False, end
        new_lengths = (
            self._terminators[self._terminators.searchsorted(replacements)]
            - replacements
        )
        lengths = np.where(has_rule, new_lengths, np.diff(starts, append=len(text)))
        read_offsets = np.where(
            has_rule, replacements, len(self._replacements) + starts
        )
        starts, read_offsets, lengths = np.stack([starts, read_offsets, lengths])[
            :, keep_mask[starts]
        ]
        return _AlignedBytes(
            np.concatenate([self._replacements, text])[
                concat_ranges(read_offsets, lengths)
            ],
            np.repeat(starts.astype(np.int32), lengths),
            starts[lengths == 0].min(initial=len(text)),
        )

    def _longest_rules(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and value of each start's longest match, using a vectorised trie walk."""
        ends, values = np.zeros((2, len(starts)), np.int64)
        padded = np.append(text, np.uint8(0xFF))
        active = np.arange(len(starts))
        positions = starts
        nodes = self._children[0]
        while len(active):
            nodes = nodes ^ padded[positions]
            is_match = self._labels[nodes] == padded[positions]
            active = active[is_match]
            positions = positions[is_match] + 1
            nodes = nodes[is_match]
            is_terminal = self._ends_rule[nodes]
            nodes = self._children[nodes]
            ends[active[is_terminal]] = positions[is_terminal]
            values[active[is_terminal]] = self._values[nodes[is_terminal]]
        return ends, values


@dataclass(frozen=True)
class Normalizer:
    """Text normaliser configured from a SentencePiece model."""

    character_map: CharacterMap | None
    dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def of(cls, model: bytes) -> "Normalizer":
        """Parse a serialised model's settings, rejecting models whose spans would be incorrect."""
        sections = list(_iter_protobuf_fields(model))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for number, value in sections if number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = (
            dict(_iter_protobuf_fields(value))
            for number, value in sections
            if number == _PIECES
        )
        if any(piece.get(_PIECE_TYPE) == _USER_DEFINED for piece in pieces):
            raise ValueError("models with user-defined symbols are not supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not trainer_spec.get(_BYTE_FALLBACK):
            raise ValueError(
                "the model must fall back to bytes, and put spaces before words"
            )
        charsmap = normalizer_spec.get(_CHARACTER_MAP)
        return cls(
            CharacterMap(charsmap) if charsmap else None,
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )

    def normalize(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised UTF-8 bytes and their source offsets, including the end offset.

        Spaces are left unescaped and space marks become spaces, since the model treats both alike.
        """
        mapped = (
            self.character_map.apply(text)
            if self.character_map
            else _identity_alignment(text)
        )
        data = mapped.data
        offsets = np.append(mapped.origins, np.int32(len(text)))
        if self.remove_extra_spaces:
            is_space = np.append(True, data == _SPACE)
            extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
            data = np.delete(data, extra_spaces)
            offsets = np.delete(offsets, extra_spaces)
        if SPACE_MARK.encode() in data.tobytes():
            data, offsets = _replace_space_marks(data, offsets)
        if self.remove_extra_spaces:
            length = len(data.tobytes().rstrip(b" "))
            data = data[:length]
            offsets = offsets[: length + 1]
        if self.dummy_prefix and len(data if self.remove_extra_spaces else text):
            prefix_offset = np.int32(min(offsets[0], mapped.first_deleted))
            data = np.append(np.uint8(_SPACE), data)
            offsets = np.append(prefix_offset, offsets)
        return data, offsets


def disable_normalization(model: bytes) -> bytes:
    """Append a no-op spec for pre-normalised text; protobuf keeps a field's last value."""
    return model + _NO_NORMALIZATION


def _identity_alignment(text: np.ndarray) -> _AlignedBytes:
    starts = np.arange(len(text), dtype=np.int32) * (text & 0xC0 != 0x80)
    return _AlignedBytes(text, np.maximum.accumulate(starts), len(text))


def _replace_space_marks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = SPACE_MARK.encode()
    marks = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    replaced = data.copy()
    continuations = np.append(marks + 1, marks + 2)
    replaced[marks] = _SPACE
    return np.delete(replaced, continuations), np.delete(offsets, continuations)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            fixed_length = {1: 8, 5: 4}.get(tag & 7)
            length, pos = (
                (fixed_length, pos) if fixed_length else _read_varint(message, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
