"""Bounded Levenshtein distance as a column function, using a banded bit-parallel algorithm.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
Only the ``2 * max_edits + 1`` central diagonals of the DP matrix are needed. The deltas between
their cells fit in one integer, so each character costs a few bit operations at any text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    concat,
    get,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
)

from nightledger.functions.columns import sum_columns
from nightledger.llm.columns import let

# The band and a carry bit must fit in a signed 32-bit integer.
MAX_SUPPORTED_EDITS = 14

_BINARY_SEARCH_STEPS = [1 << power for power in range(30, -1, -1)]


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS}")
    distance = let(
        _strip_common_affixes(left, right),
        lambda pair: _banded_distance(pair[0], pair[1], max_edits),
    )
    similar_length = F.abs(F.length(left) - F.length(right)) <= max_edits
    return when(similar_length, distance <= max_edits).otherwise(False)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings as character arrays, without their common prefix and suffix.

    A space is appended to both to keep them non-empty. Neither step changes the edit distance.
    """
    min_len = least(F.length(left), F.length(right))

    def strip_affixes(prefix_len: Column) -> Column:
        def slice_chars(suffix_len: Column) -> Column:
            parts = (
                s.substr(prefix_len + 1, F.length(s) - prefix_len - suffix_len)
                for s in (left, right)
            )
            return array(*(split(concat(part, lit(" ")), "") for part in parts))

        return let(
            _binary_search_max(
                min_len - prefix_len, lambda n: right.endswith(F.right(left, n))
            ),
            slice_chars,
        )

    return let(
        _binary_search_max(min_len, lambda n: right.startswith(F.left(left, n))),
        strip_affixes,
    )


def _binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest length up to ``limit`` that satisfies ``predicate``."""

    def search(max_length: Column) -> Column:
        def advance(length: Column, step: Column) -> Column:
            can_advance = (length + step <= max_length) & predicate(length + step)
            return when(can_advance, length + step).otherwise(length)

        return aggregate(lit(_BINARY_SEARCH_STEPS), lit(0), advance)

    return let(limit, search)


def _banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance of two similar-length arrays; values over ``max_edits`` are inexact.

    In column ``j`` of the DP matrix, bit ``b`` represents row ``j - max_edits + b``. The ``rises``
    (``vp``) and ``falls`` (``vn``) bit vectors mark vertical deltas of +1 and -1. The distance is
    tracked along the diagonal that ends in the last cell, where it is non-decreasing.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1
    final_diagonal = max_edits + size(left) - size(right)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(vp.alias("rises"), vn.alias("falls"), distance.alias("distance"))

    def bitwise_nor(a: Column, b: Column) -> Column:
        return bitwise_not(a.bitwiseOR(b)).bitwiseAND(band_mask)

    def advance(state: Column, col_index: Column) -> Column:
        vp = state["rises"]
        vn = state["falls"]
        distance = state["distance"]

        def find_zero_diagonal_deltas(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp).bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                distance + 1 - getbit(d0, final_diagonal),
            )

        band_chars = enumerate(
            get(left, col_index + (bit - max_edits)) for bit in range(width)
        )
        match_mask = sum_columns(
            when(char == right[col_index], 1 << bit).otherwise(0)
            for bit, char in band_chars
        )
        next_state = let(let(match_mask, find_zero_diagonal_deltas), compute_next_state)
        return when(distance > max_edits, state).otherwise(next_state)

    initial = make_state(
        lit(band_mask - padding_mask),
        lit(padding_mask),
        F.abs(final_diagonal - max_edits),
    )
    return aggregate(sequence(lit(0), size(right) - 1), initial, advance)["distance"]
