"""Scan text for credentials, with all rules compiled into a single automaton.

One backward pass over the bytes finds the start offset of every match, at a cost independent of
the number of rules. Only the matches are then rescanned forwards to find their end offsets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.arrays import RaggedArray
from nightledger.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from nightledger.llm.tasks import with_computed_columns

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as non-overlapping, leftmost-longest matches of ``pattern``.

    A match that does not also fully match ``confirm`` is dropped, and its span is not rescanned.
    """

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

# Secret assignments, access keys and long hex strings, followed by well-known credential formats.
RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]+",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]{6,}",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("upper_hex", "[0-9A-F]{32,}", "[0-9]*[A-F][0-9A-F]*"),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )?PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule(
        "slack_token", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("url_password", r"://[\w.%+-]+:[\w.%+!$*~-]+@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace ``text`` with ``secrets``, an array of (kind, start, end), without a shuffle.

    Offsets are zero-based code point indexes with exclusive ends. Secrets are sorted by start, then
    by rule order; different kinds may overlap. Null or empty text has no secrets, and long text is
    scanned in full. Each input row, including duplicates, produces one output row. Other columns
    are preserved, except that an existing ``secrets`` column is replaced.
    """
    scanner = _SecretScanner(rules)
    return with_computed_columns(
        docs,
        lambda batch: [scanner.scan(batch["text"])],
        "secrets array<struct<kind: string, start: int, end: int>>",
        consumed=["text"],
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [rule.pattern for rule in rules]
        confirm_patterns = [rule.confirm or rule.pattern for rule in rules]
        self._kinds = [rule.kind for rule in rules]
        self._start_finder = compile_start_finder(patterns)
        self._matcher = compile_matcher(patterns + confirm_patterns)

    def scan(self, texts: pa.Array) -> pa.ListArray:
        text_bytes = RaggedArray.of_bytes(texts)
        data = np.insert(text_bytes.values, text_bytes.offsets[1:], SEPARATOR)
        text_starts = text_bytes.offsets + np.arange(len(text_bytes.offsets))
        starts, rule_ids, ends = (
            np.array(self._matches(data), np.int64).reshape(-1, 3).T
        )
        base_offsets = text_starts[np.searchsorted(text_starts, starts, "right") - 1]
        continuations = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> pa.Array:
            skipped = continuations.searchsorted(
                byte_offsets
            ) - continuations.searchsorted(base_offsets)
            return pa.array(byte_offsets - base_offsets - skipped, pa.int32())

        fields = [
            pa.array(self._kinds).take(rule_ids),
            to_char_offsets(starts),
            to_char_offsets(ends),
        ]
        spans = pa.StructArray.from_arrays(fields, fields=list(_SPAN_TYPE))
        return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), spans)

    def _matches(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """Return confirmed matches as sorted (start, rule index, end) tuples, with byte offsets."""
        accepts = self._start_finder.accepts
        states = self._start_finder.states(data[::-1])[::-1]
        starts = np.flatnonzero(accepts.any(axis=1)[states])
        start_indexes, rule_ids = np.nonzero(accepts[states[starts]])
        matches, last_end = [], [0] * len(self._kinds)
        for start, rule_id in zip(starts[start_indexes].tolist(), rule_ids.tolist()):
            if start >= last_end[rule_id]:
                last_end[rule_id], state = self._matcher.longest_match(
                    data.data, start, rule_id
                )
                if self._matcher.accepts[state, len(self._kinds) + rule_id]:
                    matches.append((start, rule_id, last_end[rule_id]))
        return matches
