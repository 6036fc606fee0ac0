"""Compile multiple regular expressions into a single minimal DFA over UTF-8 bytes.

Patterns are ASCII and may use literals, character classes, groups, alternation, greedy quantifiers
and the ``i`` flag. Anchors, lookarounds and backreferences need more than a DFA and are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and matches no pattern, so it can separate texts.
SEPARATOR = 0xFF

_LANE_BYTES = 256
_WARMUP_BYTES = 48


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA with start state 0."""

    symbols: (
        np.ndarray
    )  # byte -> equivalence class (bytes that no pattern distinguishes)
    transitions: np.ndarray  # state, symbol -> state
    accepts: np.ndarray  # state, pattern -> whether a match ends here

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that advance in lockstep, one vectorized operation per step.
        Each lane predicts its entry state from a short warm-up; rare mispredictions are recomputed.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        steps = self.symbols.take(padded).reshape(-1, _LANE_BYTES).T.copy()
        num_lanes = steps.shape[1]
        num_symbols = self.transitions.shape[1]
        entry_states = np.zeros(num_lanes, np.int32)
        for symbols in steps[-_WARMUP_BYTES:, :-1]:
            entry_states[1:] = self.transitions.take(
                entry_states[1:] * num_symbols + symbols
            )
        states = np.empty(steps.shape, np.int32)
        current = entry_states
        for step, symbols in enumerate(steps):
            states[step] = current = self.transitions.take(
                current * num_symbols + symbols
            )
        exit_states = states[-1]
        for lane in np.flatnonzero(entry_states[1:] != exit_states[:-1]) + 1:
            while lane < num_lanes and entry_states[lane] != exit_states[lane - 1]:
                entry_states[lane] = exit_states[lane - 1]
                states[:, lane] = self._walk(
                    entry_states[lane], steps[:, lane].tolist()
                )
                lane += 1
        return states.T.ravel()[: len(data)]

    def longest_match(
        self, data: memoryview, start: int, pattern_id: int
    ) -> tuple[int, int]:
        """Return the end offset and final state of a pattern's longest match from ``start``."""
        transitions = self._moves
        symbols = self.symbols.data
        accepts, is_live = self._outlooks[pattern_id]
        state, longest = 0, (start, 0)
        for end, byte in enumerate(data[start:], start + 1):
            state = transitions[state][symbols[byte]]
            if accepts[state]:
                longest = end, state
            elif not is_live[state]:
                break
        return longest

    def _walk(self, state: int, symbols: list[int]) -> list[int]:
        transitions = self._moves
        return list(
            accumulate(symbols, lambda acc, x: transitions[acc][x], initial=state)
        )[1:]

    @cached_property
    def _moves(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _outlooks(self) -> list[tuple[list[bool], list[bool]]]:
        """Per-pattern masks of accepting states and live states (those that can reach a match)."""
        live, expanded = None, self.accepts
        while not np.array_equal(live, expanded):
            live = expanded
            expanded = expanded | expanded[self.transitions].any(axis=1)
        return list(zip(self.accepts.T.tolist(), live.T.tolist()))


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts a pattern when the entire input read so far matches it."""
    return _minimize_dfa(_GlushkovNfa(patterns, backward_search=False).determinized())


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backwards and accepts a pattern wherever a match starts."""
    return _minimize_dfa(_GlushkovNfa(patterns, backward_search=True).determinized())


class _Fragment(NamedTuple):
    """An NFA fragment, with the subpattern's first and last positions stored as bitsets."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovNfa:
    """A Glushkov NFA, with a start state plus one state per character position in the patterns."""

    def __init__(self, patterns: Sequence[str], backward_search: bool) -> None:
        self._backward = backward_search
        self._bytes = [[backward_search] * 256]
        self._follow = [int(backward_search)]
        self._ends = []
        for pattern in patterns:
            tree = _parser.parse(pattern.encode("ascii"))
            fragment = self._sequence(tree, tree.state.flags)
            if fragment.optional:
                raise ValueError(f"{pattern!r} matches the empty text")
            self._follow[0] |= fragment.first
            self._ends.append(fragment.last)

    def determinized(self) -> Automaton:
        """Convert the NFA to a DFA using subset construction."""
        byte_classes, symbols = np.unique(
            np.array(self._bytes).T, axis=0, return_inverse=True
        )
        symbol_masks = [
            sum(1 << int(pos) for pos in np.flatnonzero(row)) for row in byte_classes
        ]
        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = 0
            for position in _iter_set_bits(subset):
                reachable |= self._follow[position]
            targets = [reachable & mask for mask in symbol_masks]
            for target in targets:
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
            transitions.append([state_ids[target] for target in targets])
        accepts = np.array(
            [[bool(subset & ends) for ends in self._ends] for subset in subsets]
        )
        return Automaton(
            symbols.ravel().astype(np.uint8), np.array(transitions), accepts
        )

    def _sequence(self, nodes: _parser.SubPattern, flags: int) -> _Fragment:
        fragments = [self._fragment(opcode, value, flags) for opcode, value in nodes]
        return self._chained(fragments[::-1] if self._backward else fragments)

    def _fragment(self, opcode, value, flags: int) -> _Fragment:
        match opcode:
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY:
                return self._character(opcode, value, flags)
            case _parser.SUBPATTERN:
                _, flags_on, flags_off, body = value
                return self._sequence(body, (flags | flags_on) & ~flags_off)
            case _parser.BRANCH:
                firsts, lasts, optional = zip(
                    *(self._sequence(body, flags) for body in value[1])
                )
                return _Fragment(sum(firsts), sum(lasts), any(optional))
            case _parser.MAX_REPEAT:
                return self._repeat(*value, flags)
        raise ValueError(f"an automaton cannot express {opcode}")

    def _character(self, opcode, value, flags: int) -> _Fragment:
        char_regex = _compiler.compile(
            _parser.SubPattern(_parser.State(), [(opcode, value)]), flags | re.ASCII
        )
        matched = [bool(char_regex.match(bytes([byte]))) for byte in range(SEPARATOR)]
        position = 1 << len(self._follow)
        self._bytes.append([*matched, False])
        self._follow.append(0)
        return _Fragment(position, position, optional=False)

    def _repeat(
        self, lower: int, upper: int, body: _parser.SubPattern, flags: int
    ) -> _Fragment:
        unbounded = upper == _parser.MAXREPEAT
        copies = [
            self._sequence(body, flags)
            for _ in range(max(lower, 1) if unbounded else upper)
        ]
        if unbounded:
            self._link(copies[-1].last, copies[-1].first)
        optional_copies = [copy._replace(optional=True) for copy in copies[lower:]]
        return self._chained(copies[:lower] + optional_copies)

    def _chained(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
                combined.optional and fragment.optional,
            )
        return combined

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self._follow[position] |= targets


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        highest = bits.bit_length() - 1
        yield highest
        bits ^= 1 << highest


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining blocks until their states are equivalent."""
    blocks, first_states = _factorize_rows(dfa.accepts)
    num_blocks = 0
    while len(first_states) > num_blocks:
        num_blocks = len(first_states)
        blocks, first_states = _factorize_rows(
            np.column_stack([blocks, blocks[dfa.transitions]])
        )
    transitions = blocks[dfa.transitions[first_states]].astype(np.int32)
    return Automaton(dfa.symbols, transitions, dfa.accepts[first_states])


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label-encode rows in order of appearance; return the codes and each code's first index."""
    _, first_indices, inverse = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    sorted_indices = np.sort(first_indices)
    return (
        np.searchsorted(sorted_indices, first_indices)[inverse.ravel()],
        sorted_indices,
    )
