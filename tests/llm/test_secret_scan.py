"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.automaton import compile_matcher, compile_start_finder
from nightledger.llm.secret_scan import RULES, find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    load_sample_rows,
    add_conflicting_columns,
)

PATTERNS = [
    "(a|bc)+d?",
    r"[^a]{2,3}\d",
    "(?i)ab*(c|)a",
    "a(?i:b).c{2,}",
    "(ab?){2}(c*d)*1",
]
MATCHER = compile_matcher(PATTERNS)
START_FINDER = compile_start_finder(PATTERNS)

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "é😀",
    ),
    *(
        "AKIA",
        "ABCD1234EFGH",
        "0123456789abcdef",
        "abcde",
        "\n",
        "ghp_",
        "xoxb-",
        "eyJ",
        ".",
        "@",
    ),
]


def by_regex(text: str | None) -> list[dict]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if re.fullmatch(rule.confirm or rule.pattern, match[0], re.ASCII)
    )
    return [
        {"kind": RULES[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in matches
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(st.text("abcdAB1\n", min_size=1, max_size=12))
def test_automata_accept_same_strings_as_regexes(text):
    data = np.frombuffer(text.encode(), np.uint8)
    full_matches = [bool(re.fullmatch(pattern, text)) for pattern in PATTERNS]
    assert MATCHER.accepts[MATCHER.states(data)[-1]].tolist() == full_matches
    match_starts = [
        [bool(re.match(pattern, text[pos:])) for pattern in PATTERNS]
        for pos in range(len(text))
    ]
    assert (
        START_FINDER.accepts[START_FINDER.states(data[::-1])[::-1]].tolist()
        == match_starts
    )


def test_equivalent_states_are_merged():
    # The textbook minimal DFA has four states, plus a dead state for all other bytes.
    assert len(compile_matcher(["(a|b)*abb|(ab|b|a)*abb"]).transitions) == 5


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", r"(a)\1", "a(?=b)", "a+?", "clé"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_matcher([pattern])


def test_spans_match_per_rule_regex_search(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 300))) for _ in range(300)),
        "token=token: swallowed",
        "é" * 1_500_000 + " secret" + " " * 5000 + "= " + "x" * 100_000,
        "-----BEGIN RSA PRIVATE KEY----- db://me:pw@host eyJa.eyJb.c ghp_"
        + "Z" * 36
        + "AB" * 16,
        *("0123456789ab", "0123456789ab", "token", "=abcdefgh"),
    ]
    actual = [
        row["secrets"]
        for row in collect_sorted_by_id(find_secrets(documents(spark, texts)))
    ]
    assert actual == list(map(by_regex, texts))
    assert {span["kind"] for spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["token=abcdef"]), "Secrets", "start"
    )
    spans = [{"kind": "assign", "start": 0, "end": 12}]
    expected = {"doc_id": 0, "start": "clash", "secrets": spans}
    assert collect_sorted_by_id(find_secrets(docs_df.union(docs_df))) == [expected] * 2
    assert find_secrets(docs_df.limit(0)).isEmpty()


def test_query_counts_and_hashes_base_secret_kinds(spark, sample_dir):
    rows = collect_sorted_by_id(queries.secret_spans(spark, sample_dir))
    for row, doc in zip(rows, load_sample_rows(sample_dir), strict=True):
        spans = [
            f"{span['kind']}:{span['start']}:{span['end']}"
            for span in by_regex(doc["text"])
        ]
        base_spans = [
            span for span in spans if span.startswith(queries.BASE_SECRET_KINDS)
        ]
        assert row["spans"] == ",".join(spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(base_spans)
    assert any(row["n_assign"] and row["n_hex"] for row in rows)
