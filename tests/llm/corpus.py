"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightledger.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "  two  spaces\tand a tab \n",
    "é́ ﬁn ①② ｆｕｌｌ　width\u00a0 no-break\u2003 em \u0085 next",
    "it's 1,234.5 they'll 'S <|endoftext|>  <|endoftext|> <s> </s> <unk> <0x41>",
    "日本語 の 文章 😀 𝔘𝔫𝔦 русский текст हिन्दी पाठ",
    "a▁mark ▁ ▁▁ \x00 \x1c \ufeff \ufffd end▁",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with ids starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("clash")))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by ascending ``key`` with nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key] or 0)
    )


def generate_random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate space-separated random words of two to seven letters."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def load_sample_rows(sample_dir: str, table_name: str = "documents") -> list[dict]:
    """Load a sample table's rows, sorted by its first column."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
