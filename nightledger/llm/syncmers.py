"""Document fingerprinting and shared passage detection using closed syncmers.

Based on Edgar, "Syncmers are more sensitive than minimizers" (2021). A ``k``-character window is an
anchor if its first or last ``s``-character substring has the minimum hash. Selection depends only
on the window, so a copied passage has the same anchors wherever it appears, and two texts that
share ``2 * k - s - 1`` consecutive characters share an anchor.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from nightledger.llm.arrays import to_code_points, mix64, window_hashes
from nightledger.llm.tasks import to_python_strings, with_computed_columns

# A serialized anchor is six bytes: five for its hash and one for its offset from the previous anchor.
_HASH_BITS = 40
_ANCHOR_BYTES = 6

_PASSAGES_DDL = "array<struct<start: int, other_start: int, length: int>>"
_PASSAGE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "other_start", "length")]
)


class Fingerprint(NamedTuple):
    """The positions (in code points) and hashes of a text's anchors."""

    positions: np.ndarray
    hashes: np.ndarray

    def written(self) -> str:
        """Serialize the fingerprint to base64, using eight characters per anchor."""
        deltas = np.diff(self.positions, prepend=0)
        records = (
            (deltas << _HASH_BITS | self.hashes)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        return base64.b64encode(records[:, :_ANCHOR_BYTES].tobytes()).decode()

    @classmethod
    def read(cls, serialized: str) -> "Fingerprint":
        """Deserialize a fingerprint produced by ``written``."""
        records = np.frombuffer(base64.b64decode(serialized), np.uint8).reshape(
            -1, _ANCHOR_BYTES
        )
        packed = np.pad(records, [(0, 0), (0, 8 - _ANCHOR_BYTES)]).view("<i8").ravel()
        return cls(np.cumsum(packed >> _HASH_BITS), packed & (1 << _HASH_BITS) - 1)


class Match(NamedTuple):
    """The fraction of matched anchors across both texts, and the locations of shared passages."""

    likeness: float
    passages: list[tuple[int, int, int]]


@dataclass(frozen=True)
class Syncmers:
    """An anchor selection scheme that selects about ``2 / (k - s + 1)`` of all positions."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not (self.s > 0 and 0 < self.k - self.s < 256):
            raise ValueError("s must be positive, and k greater by 1 to 255")

    def fingerprint(self, text: str) -> Fingerprint:
        """Fingerprint a text. If it is too short to have an anchor, hash it whole as a single anchor."""
        smer_hashes = window_hashes(to_code_points(text), self.s)
        last_offset = self.k - self.s
        window_mins = _sliding_window_min(smer_hashes, last_offset + 1)
        positions = np.flatnonzero(
            np.minimum(smer_hashes[: len(window_mins)], smer_hashes[last_offset:])
            == window_mins
        )
        if not len(positions):
            text_hash = xxhash.xxh3_64_intdigest(text.encode()) >> 64 - _HASH_BITS
            return Fingerprint(np.zeros(1, np.int64), np.array([text_hash]))
        hashes = smer_hashes[positions + last_offset]
        for offset in range(0, last_offset, self.s):
            hashes = mix64(hashes) + smer_hashes[positions + offset]
        return Fingerprint(positions, (hashes >> 64 - _HASH_BITS).view(np.int64))

    def match(self, left: Fingerprint, right: Fingerprint) -> Match:
        """Match equal anchors in order, and chain overlapping matches with the same relative offset.

        A passage is given by its start in each text and its length, from its first anchor to the end
        of its last. It may therefore miss up to ``k - s`` characters at either end of the copied text.
        """
        _, left_indices, right_indices = np.intersect1d(
            _disambiguate_hashes(left.hashes),
            _disambiguate_hashes(right.hashes),
            assume_unique=True,
            return_indices=True,
        )
        if not len(left_indices):
            return Match(0.0, [])
        order = np.argsort(left_indices)
        left_pos = left.positions[left_indices[order]]
        right_pos = right.positions[right_indices[order]]
        deltas = np.diff(left_pos)
        breaks = np.flatnonzero((deltas != np.diff(right_pos)) | (deltas > self.k))
        run_starts = np.append(0, breaks + 1)
        run_ends = np.append(breaks, len(left_pos) - 1)
        lengths = left_pos[run_ends] - left_pos[run_starts] + self.k
        passages = list(
            zip(
                left_pos[run_starts].tolist(),
                right_pos[run_starts].tolist(),
                lengths.tolist(),
            )
        )
        return Match(
            2 * len(left_indices) / (len(left.hashes) + len(right.hashes)), passages
        )


def fingerprint_texts(
    docs: DataFrame, against: Sequence[str] = (), syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Replace ``text`` with a ``fingerprint`` string column, without a shuffle.

    Each text column ``x`` in ``against`` is also replaced with ``x_fingerprint`` and compared with
    ``text``: ``near_x`` is the similarity (0 to 1), and ``x_passages`` lists the shared passages.

    Nulls are treated as empty, and long texts are not truncated. Identical texts, including empty
    ones, have identical fingerprints and similarity 1. If substrings tie for the minimum hash, the
    window is an anchor when any of them is first or last. Each input row yields one output row,
    including duplicates. Other columns pass through unless an output column has the same name.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> list[pa.Array]:
        fingerprints, *comparison_columns = (
            [syncmers.fingerprint(text) for text in to_python_strings(batch[name])]
            for name in ("text", *against)
        )
        columns = [pa.array(map(Fingerprint.written, fingerprints))]
        for other_fingerprints in comparison_columns:
            columns += [
                pa.array(map(Fingerprint.written, other_fingerprints)),
                *_match_batch(syncmers, fingerprints, other_fingerprints),
            ]
        return columns

    column_ddls = ["fingerprint string"]
    for name in against:
        column_ddls.append(
            f"{name}_fingerprint string, near_{name} double, {name}_passages {_PASSAGES_DDL}"
        )
    return with_computed_columns(
        docs, compute_fingerprints, ", ".join(column_ddls), consumed=["text", *against]
    )


def match_fingerprints(
    pairs: DataFrame, left_col: str, right_col: str, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add ``likeness`` and ``passages`` by comparing two fingerprint columns. Nulls never match."""

    def compute_matches(batch: pa.RecordBatch) -> list[pa.Array]:
        fingerprint_columns = (
            [*map(Fingerprint.read, to_python_strings(batch[name]))]
            for name in (left_col, right_col)
        )
        return _match_batch(syncmers, *fingerprint_columns)

    return with_computed_columns(
        pairs, compute_matches, f"likeness double, passages {_PASSAGES_DDL}"
    )


def _match_batch(
    syncmers: Syncmers, left: list[Fingerprint], right: list[Fingerprint]
) -> list[pa.Array]:
    similarities, passages = zip(*map(syncmers.match, left, right))
    return [
        pa.array(similarities, pa.float64()),
        pa.array(passages, pa.list_(_PASSAGE_TYPE)),
    ]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _disambiguate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes distinct by adding each one's occurrence index."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    occurrence_indices = np.empty(len(hashes), np.int64)
    occurrence_indices[order] = np.arange(len(hashes)) - sorted_hashes.searchsorted(
        sorted_hashes
    )
    return mix64(hashes.view(np.uint64)) + occurrence_indices.view(np.uint64)
