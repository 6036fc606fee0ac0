"""Tests for URL filtering. All URLs and labels in this module are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from nightledger.llm import queries
from nightledger.llm.url_filter import classify_urls, mine_url_rules
from nightledger.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    load_sample_rows,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "url string, verdict string"
URL_RULE_SCHEMA = "host string, path string, verdict string"


def make_labelled_urls() -> list[tuple[str, str]]:
    """Generate URLs that are blocked only if both "free" and "bets" occur, with 2% label noise."""
    rng, rows = Random(18), []
    for i in range(400):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["bets", "maps", "faq"])
        should_block = (host, path) == ("free", "bets")
        verdict = "block" if should_block != (rng.random() < 0.02) else "allow"
        rows.append((f"https://{host}.test/{path}/{i}", verdict))
    return rows


def brute_force_association_rules(
    rows: list[tuple[str, str]], least: int, confidence: float
) -> list[tuple]:
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in rows:
        _, host, tld, *path = re.findall("[a-z]+", url)
        tokens = sorted(
            [f"host:{host}", f"host:{tld}", *(f"path:{word}" for word in path)]
        )
        sizes = range(1, len(tokens) + 1)
        itemsets = [itemset for size in sizes for itemset in combinations(tokens, size)]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    confidences = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= least
    }

    def get_max_parent_confidence(tokens: tuple, verdict: str) -> float:
        return max(
            confidences.get((parent, verdict), 0)
            for parent in combinations(tokens, len(tokens) - 1)
        )

    return [
        (
            list(tokens),
            verdict,
            rule_confidence,
            rule_counts[tokens, verdict] / len(rows),
        )
        for (tokens, verdict), rule_confidence in confidences.items()
        if rule_confidence >= confidence
        and rule_confidence > get_max_parent_confidence(tokens, verdict)
    ]


def match_url_rule(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


@pytest.fixture(scope="module")
def mined(spark):
    invalid_rows = [
        (None, "block"),
        ("https://free.test/", None),
        ("https://free.test/", "maybe"),
    ]
    labelled_df = create_literal_df(
        spark,
        make_labelled_urls() + make_labelled_urls()[:50] + invalid_rows,
        LABELLED_SCHEMA,
    )
    return mine_url_rules(
        add_conflicting_columns(labelled_df, "token", "items"), min_support=0.05
    )


def test_mined_rules_match_brute_force(mined):
    assert_same_rows(
        mined.drop("key"),
        brute_force_association_rules(make_labelled_urls(), least=20, confidence=0.9),
    )


def test_static_rules_take_precedence_over_mined_rules(spark, mined):
    blocked_urls = [
        "http://FREE.other/Bets?x",
        "http://free.other/" + "a/" * 50_000 + "bets",
    ]
    urls = [
        *blocked_urls,
        *(
            "http://free.example.net/en/bets",
            "http://free.other/news",
            "http://bets.other/free",
        ),
        *(
            "HTTP://A.Example.NET/en",
            "x://net/",
            "http://a.net",
            "http://a.net?/",
            "http://anet/",
        ),
        *(
            "http://myexample.com/de/",
            "http://É.org/fr/#a://b",
            "http://a.net:80/",
            "a.net/",
            "",
        ),
        *("://\n.net/\n", None, None, "x://net/"),
    ]
    pages_df = create_literal_df(spark, enumerate(urls), "page_id bigint, url string")
    static_rules_df = create_literal_df(
        spark, [*queries.URL_RULES, (None, "/", "block")], URL_RULE_SCHEMA
    )
    rows = collect_sorted_by_id(
        classify_urls(
            add_conflicting_columns(pages_df, "verdict", "best"), static_rules_df, mined
        ),
        "page_id",
    )
    for row, url in zip(rows, urls, strict=True):
        *expected_fields, verdict = match_url_rule(url)
        assert [row["host"], row["path"], row["rule"]] == expected_fields
        assert row["verdict"] == (
            verdict or ("block" if url in blocked_urls else "allow")
        )
    assert (rows[0]["mined_rule"], rows[0]["best"]) == (
        "host:free & path:bets",
        "clash",
    )


def test_long_frequent_url_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    labelled_df = create_literal_df(
        spark,
        [(f"http://x.test/{path}/{n}", "block") for n in range(9)],
        LABELLED_SCHEMA,
    )
    assert mine_url_rules(labelled_df, tokens_per_url=6).count() == 66


@pytest.mark.parametrize("tokens_per_url", [1, 2])
def test_mines_all_rules_when_urls_exceed_token_limit(spark, tokens_per_url):
    labelled_df = create_literal_df(spark, make_labelled_urls(), LABELLED_SCHEMA)
    rules_df = mine_url_rules(
        labelled_df, min_support=0.05, tokens_per_url=tokens_per_url
    )
    assert_same_rows(
        rules_df.drop("key"),
        brute_force_association_rules(make_labelled_urls(), least=20, confidence=0.9),
    )


def test_mines_rules_from_all_tokens_of_long_urls(spark):
    rng, rows = Random(5), []
    for i in range(300):
        words = [word for word in "abcdefghij" if rng.random() < 0.75]
        should_block = (set("abc") <= set(words)) != (rng.random() < 0.05)
        rows.append(
            (
                f"http://x.test/{'/'.join(words)}/{i}",
                "block" if should_block else "allow",
            )
        )
    expected = brute_force_association_rules(rows, least=30, confidence=0.9)
    assert max(len(tokens) for tokens, *_ in expected) > 3
    rules_df = mine_url_rules(
        create_literal_df(spark, rows, LABELLED_SCHEMA), min_urls=30
    )
    assert_same_rows(rules_df.drop("key"), expected)


def test_defaults_to_allow_without_rules_and_handles_empty_input(spark):
    mined_rules_df = mine_url_rules(create_literal_df(spark, [], LABELLED_SCHEMA))
    static_rules_df = create_literal_df(spark, [], URL_RULE_SCHEMA)
    pages_df = create_literal_df(spark, [("http://a.test/",)], "url string")
    assert (
        classify_urls(pages_df, static_rules_df, mined_rules_df).first().verdict
        == "allow"
    )
    assert classify_urls(pages_df.limit(0), static_rules_df, mined_rules_df).isEmpty()


def test_query_applies_static_rules_and_classifies_every_page(spark, sample_dir):
    rows = collect_sorted_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    for row, page in zip(rows, load_sample_rows(sample_dir, "pages"), strict=True):
        static_verdict = row["rule"] and row["verdict"]
        assert (
            row["host"],
            row["path"],
            row["rule"],
            static_verdict,
        ) == match_url_rule(page["url"])
    assert {row["verdict"] for row in rows if not row["rule"]} == {"allow", "block"}
