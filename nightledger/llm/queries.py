"""Queries that run each corpus operator on its full input table, given ``(spark, data_dir)``.

Large outputs, such as token ids, are returned as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from nightledger.llm.defaults import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    assign_cyclic_weights,
    get_tokenizer_path,
)
from nightledger.llm.jaccard_join import jaccard_join
from nightledger.llm.language import identify_languages, train_language_filters
from nightledger.llm.line_dedup import dedup_lines
from nightledger.llm.mixing import mix_sources
from nightledger.llm.pieces import encode_pieces
from nightledger.llm.pivot_search import quantize_vector, top_products
from nightledger.llm.secret_scan import find_secrets
from nightledger.llm.token_files import with_checksums, write_token_files
from nightledger.llm.url_filter import classify_urls, mine_url_rules
from nightledger.llm.urls import ALLOW, BLOCK, match_listed_rules
from nightledger.operators.frames import create_literal_df
from nightledger.queries.tables import read_table
from nightledger.storage.scratch import scratch_folder

BASE_SECRET_KINDS = ("assign", "access", "hex")

# Manually curated URL rules: (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-kind counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        _read_texts(spark, data_dir), train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(_read_texts(spark, data_dir))


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's location and checksum."""
    output_dir = output or scratch_folder(spark, "tokens")
    docs = _read_texts(spark, data_dir)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return with_checksums(
        write_token_files(docs, output_dir, tokenizer_path, end_id=0).documents()
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each document and report which lines were removed."""
    removed = sort_array(concat("exact_lines", "near_lines"))
    return dedup_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "text",
        size(removed).cast("bigint").alias("n_removed"),
        size("exact_lines").cast("bigint").alias("n_exact"),
        size("near_lines").cast("bigint").alias("n_near"),
        _join_with_commas(removed).alias("removed_lines"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when source weights cycle through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for vectors whose id is a multiple of 50."""
    vector = quantize_vector("embedding", scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_products(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids, decoded text and byte spans."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL), decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(_join_with_commas(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("starts", "ends").alias("spans_hash"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using curated rule matches as training labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    curated_rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        pages, curated_rules, mine_url_rules(match_listed_rules(pages, curated_rules))
    ).drop("url")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _join_with_commas(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
