"""Column functions for URL parsing, tokenization and matching against curated host/path lists."""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
)

from nightledger.llm.columns import let

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_QUERY = r"://[^?#]*\??([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the host with A-Z lower-cased, or '' if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = _extract_url_part(url, _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or '' if there is none."""
    return _extract_url_part(url, _HOST_AND_PATH, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return distinct lower-cased alphabetic tokens prefixed by URL part, e.g. ``host:example``."""
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": _extract_url_part(url, _QUERY, 1),
    }

    def tokenize_part(part_name: str) -> Column:
        tokens = regexp_extract_all(lower(parts[part_name]), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{part_name}:"), token))

    return array_distinct(concat(*map(tokenize_part, parts)))


def match_listed_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``url`` that matches a listed rule.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its
    subdomains by path prefix. The longest rule takes precedence, then the longer host, then
    'block'. Rules with a null field are ignored. The list is joined on domain, so it has no size
    limit.
    """
    rules_df = rules_df.select(col("host").alias("domain"), "path", "verdict").dropna()
    [max_depth] = rules_df.agg(F.max(size(split("domain", r"\.")))).first()
    depths = sequence(lit(1), lit(max_depth or 1))

    def get_domain_suffixes(host: Column) -> Column:
        get_suffix = partial(call_function, "substring_index", host, lit("."))
        return array_distinct(transform(depths, lambda depth: get_suffix(-depth)))

    rule = concat("domain", "path")
    priority = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    return (
        urls_df.select(
            "url",
            explode(let(extract_host("url"), get_domain_suffixes)).alias("domain"),
        )
        .join(rules_df, "domain")
        .filter(extract_path("url").startswith(col("path")))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_url_part(url: Column | str, pattern: str, group: int) -> Column:
    return coalesce(regexp_extract(url, pattern, group), lit(""))
