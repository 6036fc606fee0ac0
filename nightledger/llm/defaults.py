"""Default settings shared by the built-in corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from nightledger.operators.ordered import with_row_number
from nightledger.storage.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, with nulls last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("is_null")).distinct()
    )
    ranked = with_row_number(sources, [], ["is_null", "source"], "rank")
    return ranked.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))
