"""URL filtering with allow/block lists, falling back to association rules for unlisted URLs.

FP-growth mines the itemsets of URL tokens that predict a verdict. Rules with enough support and
confidence are indexed by one token each, and a URL is checked only against the rules indexed by
its own tokens. No Python runs on the executors.
"""

from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from nightledger.llm.urls import (
    ALLOW,
    BLOCK,
    extract_host,
    match_listed_rules,
    extract_path,
    tokenize_url,
)
from nightledger.operators.frames import union_by_name
from nightledger.storage.scratch import (
    in_stored_steps,
    materialize,
    materialize_and_count,
)

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")


@in_stored_steps
def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    tokens_per_url: int = 8,
) -> DataFrame:
    """Mine association rules from rows with a ``url`` and a ``verdict`` ('allow' or 'block').

    Returns each rule's ``tokens``, ``verdict``, ``confidence``, ``support`` and join ``key`` (its
    rarest token). A rule must hold for at least ``min_support`` of the labelled URLs and at least
    ``min_urls`` URLs, and have higher confidence than the rules with one of its tokens removed.

    FP-growth enumerates every subset of a frequent itemset, so one long, common URL would produce
    exponentially many. It therefore runs only on tokens that rank among the ``tokens_per_url`` most
    discriminative in every URL containing them. Itemsets with any other token are grown level by
    level while they can still yield a rule. Both methods are exact, so ``tokens_per_url`` never
    changes the result.

    Duplicate rows count once. Rows with a null URL or any other verdict are ignored, as are extra
    columns. Empty input returns no rules.
    """
    training_df, total_count = materialize_and_count(
        labelled.select("url", "verdict")
        .filter(isnotnull("url") & col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    min_count = max(min_support * total_count, min_urls)
    url_tokens_df = training_df.withColumn("token", explode(tokenize_url("url")))
    is_blocked = (col("verdict") == BLOCK).cast("double")
    frequent_tokens_df = materialize(
        url_tokens_df.groupBy("token")
        .agg(count("*").alias("urls"), avg(is_blocked).alias("blocked_share"))
        .filter(col("urls") >= min_count)
    )
    token_score = F.abs(
        col("blocked_share") - training_df.agg(avg(is_blocked)).scalar()
    )
    ranked_tokens = sort_array(
        collect_list(struct("telling", "urls", "token")), asc=False
    )
    baskets_df = materialize(
        url_tokens_df.join(
            frequent_tokens_df.withColumn("telling", token_score), "token"
        )
        .groupBy("url", "verdict")
        .agg(ranked_tokens["token"].alias("tokens"))
        .groupBy("tokens", "verdict")
        .agg(count("*").alias("urls"))
    )
    excess_tokens = F.slice("tokens", tokens_per_url + 1, size("tokens"))
    seeds_df = materialize(
        baskets_df.select(explode(excess_tokens).alias("token")).distinct()
    )
    mined_df = _mine_with_fp_growth(
        url_tokens_df.join(
            frequent_tokens_df.join(seeds_df, "token", "left_anti"), "token"
        ),
        min_count,
    )
    rules_df = materialize(
        union_by_name(
            mined_df, *_grow_seed_itemsets(seeds_df, baskets_df, mined_df, min_count)
        )
        .withColumn("confidence", col("urls") / col("matching"))
        .filter(col("confidence") >= min_confidence)
    )
    join_keys_df = (
        rules_df.select("tokens", explode("tokens").alias("token"))
        .join(frequent_tokens_df, "token")
        .groupBy("tokens")
        .agg(F.min(struct("urls", "token"))["token"].alias("key"))
    )
    support = try_divide("urls", lit(total_count)).alias("support")
    return (
        _drop_redundant_rules(rules_df)
        .join(join_keys_df, "tokens")
        .select("key", "tokens", "verdict", "confidence", support)
    )


def classify_urls(
    pages_df: DataFrame, listed_df: DataFrame, mined_df: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    Each ``url`` takes the verdict of its listed ``rule`` (see ``match_listed_rules``), falling back
    to the best mined rule whose tokens it contains, then to 'allow'. Mined rules are ranked by
    confidence, then support, then 'block' over 'allow', then tokens in descending order.

    A null URL or one without ``://`` has an empty host and path. Long URLs are not truncated. Each
    distinct URL is classified once, and every input row, including duplicates, yields one output
    row. Other columns pass through unless they share a name with a result column.
    """
    urls_df = materialize(pages_df.select("url").dropna().distinct())
    priority = struct("confidence", "support", "verdict", "tokens")
    mined_matches_df = (
        urls_df.withColumn("own_tokens", tokenize_url("url"))
        .withColumn("key", explode("own_tokens"))
        .join(mined_df, "key")
        .filter(forall("tokens", lambda token: array_contains("own_tokens", token)))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    matches_df = materialize(
        match_listed_rules(urls_df, listed_df).join(mined_matches_df, "url", "full")
    )
    nested_df = pages_df.drop(*_RESULT_COLUMNS).select("url", struct("*").alias("row"))
    return nested_df.join(matches_df, "url", "left").select(
        "row.*",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        coalesce("verdict", "best.verdict", lit(ALLOW)).alias("verdict"),
        array_join("best.tokens", " & ").alias("mined_rule"),
        "best.confidence",
    )


def _mine_with_fp_growth(url_tokens_df: DataFrame, min_count: float) -> DataFrame:
    """Return the frequent itemsets (``tokens``) for each ``verdict``.

    ``matching`` counts the URLs containing the itemset; ``urls`` counts those with the verdict.
    """
    baskets_df, basket_count = materialize_and_count(
        url_tokens_df.groupBy("url", "verdict")
        .agg(collect_list("token").alias("tokens"))
        .select(array_append("tokens", col("verdict")).alias("items"))
    )
    # FP-growth rounds its minimum count up, so set the support just below the target.
    min_support = min(min_count / max(basket_count, 1) * (1 - 1e-12), 1.0)
    itemsets_df = materialize(
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets_df).freqItemsets
    )
    verdicts = lit([ALLOW, BLOCK])
    counts_df = itemsets_df.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        col("freq").alias("urls"),
    )
    antecedents_df = counts_df.filter(isnull("verdict")).select(
        "tokens", col("urls").alias("matching")
    )
    with_verdict_df = counts_df.filter(
        isnotnull("verdict") & (col("urls") >= min_count)
    )
    return materialize(with_verdict_df.join(antecedents_df, "tokens"))


def _grow_seed_itemsets(
    seeds_df: DataFrame, baskets_df: DataFrame, mined_df: DataFrame, min_count: float
) -> Iterator[DataFrame]:
    """Yield counts for itemsets with a seed token (absent from ``mined_df``), one size at a time.

    A token that excludes no URL of the opposite verdict cannot raise the confidence of its itemset
    or of any superset. Such itemsets are pruned and not extended.
    """
    error_count = col("matching") - col("urls")
    branches_df = _extend_itemsets(
        _init_seed_branches(baskets_df, seeds_df), F.slice("rest", 1, "seed_count")
    )
    level_df, itemset_count = materialize_and_count(
        _count_frequent_itemsets(branches_df, min_count)
    )
    while itemset_count:
        yield level_df
        candidates_df = branches_df.join(
            level_df.filter(error_count > 0), "tokens", "left_semi"
        )
        merged_df = candidates_df.groupBy("tokens", "rest", "verdict").agg(
            F.sum("urls").alias("urls")
        )
        branches_df = _extend_itemsets(materialize(merged_df), col("rest"))
        subsets_df = union_by_name(level_df, mined_df).select(
            col("tokens").alias("fewer"), "verdict", error_count.alias("to_beat")
        )
        level_df, itemset_count = materialize_and_count(
            _count_frequent_itemsets(branches_df, min_count)
            .withColumn("fewer", _explode_immediate_subsets())
            .join(subsets_df, ["fewer", "verdict"])
            .groupBy("tokens", "verdict", "urls", "matching")
            .agg(count_if(error_count < col("to_beat")).alias("useful_tokens"))
            .filter(col("useful_tokens") == size("tokens"))
            .drop("useful_tokens")
        )


def _init_seed_branches(baskets_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Start each basket with empty ``tokens`` and its items sorted into ``rest``, seeds first."""
    sorted_tokens = sort_array(collect_list(struct(isnull("is_seed"), "token")))[
        "token"
    ]
    return (
        baskets_df.withColumn("token", explode("tokens"))
        .join(seeds_df.withColumn("is_seed", lit(True)), "token", "left")
        .groupBy("tokens", "verdict", "urls")
        .agg(
            sorted_tokens.alias("rest"),
            count("is_seed").cast("int").alias("seed_count"),
        )
        .withColumn("tokens", array().cast("array<string>"))
    )


def _extend_itemsets(branches_df: DataFrame, candidate_tokens: Column) -> DataFrame:
    """Extend ``tokens`` by each candidate, leaving the tokens after it in ``rest``.

    ``candidate_tokens`` must be a prefix of ``rest``.
    """
    return branches_df.select(
        "*", posexplode(candidate_tokens).alias("place", "token")
    ).select(
        sort_array(array_append("tokens", col("token"))).alias("tokens"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "verdict",
        "urls",
    )


def _count_frequent_itemsets(branches_df: DataFrame, min_count: float) -> DataFrame:
    def count_urls(verdict: str) -> Column:
        url_count = F.sum(when(col("verdict") == verdict, col("urls")))
        return struct(lit(verdict).alias("verdict"), url_count.alias("urls"))

    return (
        branches_df.groupBy("tokens")
        .agg(
            array(count_urls(ALLOW), count_urls(BLOCK)).alias("both"),
            F.sum("urls").alias("matching"),
        )
        .select("tokens", inline("both"), "matching")
        .filter(col("urls") >= min_count)
    )


def _explode_immediate_subsets() -> Column:
    return explode(transform("tokens", lambda token: array_remove("tokens", token)))


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    subsets_df = rules_df.select("tokens", "verdict", "confidence").toDF(
        "fewer", "verdict", "to_beat"
    )
    redundant_df = (
        rules_df.withColumn("fewer", _explode_immediate_subsets())
        .join(subsets_df, ["fewer", "verdict"])
        .filter("confidence <= to_beat")
    )
    return rules_df.join(redundant_df, ["tokens", "verdict"], "left_anti")
