"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and
read back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage.
All stages except the last return the ``documents`` schema and drop any extra columns. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from nightledger.llm.columns import has_words
from nightledger.llm.defaults import (
    PIECE_MODEL,
    assign_cyclic_weights,
    get_tokenizer_path,
)
from nightledger.llm.jaccard_join import drop_near_duplicates
from nightledger.llm.language import identify_languages, train_language_filters
from nightledger.llm.line_dedup import dedup_lines
from nightledger.llm.mixing import mix_sources
from nightledger.llm.pieces import encode_pieces
from nightledger.queries.tables import read_table
from nightledger.storage.scratch import in_stored_steps

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum fraction of a text's n-grams that must match a single language.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no language.

    Texts that are null or contain no letters are dropped. If no document is labelled, the result is
    empty. A null ``lang`` is filled with the prediction. Duplicate rows get the same result.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        identify_languages(docs, train_language_filters(docs))
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty.

    Texts that were already null or blank are unchanged. Duplicate rows get the same result.
    """
    is_unchanged = size("exact_lines") + size("near_lines") == 0
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    return _with_char_count(deduped_df.filter(is_unchanged | has_words("text")))


def keep_first_of_similar(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Texts that are null or have no words never match and are kept. Returns at most one row per id
    and drops rows with a null id.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3, using the input word count as the budget.

    A document appears once per epoch that samples it, truncated to the sampled words. A null source
    is treated as its own source, texts that are null or have no words are dropped, and duplicate
    rows count once.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return _with_char_count(mix_sources(docs, assign_cyclic_weights(docs)).documents())


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into SentencePiece ``ids`` with their byte spans.

    ``round_trips`` is true if the ids decode to the original text. Null text is treated as empty.
    """
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    texts_df = docs.select("doc_id", "lang", "source", "text", digest)
    return encode_pieces(texts_df, get_tokenizer_path(PIECE_MODEL), decode=True).select(
        *("doc_id", "lang", "source", "ids", "starts", "ends"),
        size("ids").cast("bigint").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_first_of_similar),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    return encode(spark, _prepared(docs, preprocessing_stages, sf_dir), sf_dir)


@in_stored_steps
def _prepared(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Return the last stage's materialized output. Intermediate outputs are deleted after use."""
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _prepared(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
