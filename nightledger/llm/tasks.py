"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.llm.arrays import RaggedArray
from nightledger.storage import files
from nightledger.storage.scratch import shared_root

# Intermediate arrays can reach about 50x the batch size. A row over this limit gets its own batch.
BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "nightledger-tasks.zip"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on non-empty batches, split to fit ``BATCH_BYTES``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_split_large_batches(batches)), schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    computed_ddl: str,
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``computed_ddl``, replacing existing columns of the same name.

    The ``consumed`` columns are not sent back from Python, since Spark cannot prune them itself.
    """
    computed_schema = StructType.fromDDL(computed_ddl)
    passthrough_schema = df.drop(*computed_schema.names, *consumed).schema

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            columns = [*batch.select(passthrough_schema.names).columns, *compute(batch)]
            yield pa.record_batch(
                columns, names=passthrough_schema.names + computed_schema.names
            )

    return map_batches(
        df,
        append_columns,
        StructType(passthrough_schema.fields + computed_schema.fields),
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.tobytes().decode(errors="replace") for text in RaggedArray.of_bytes(texts)
    ]


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{files.TempFolder(spark, shared_root(spark), 'code').path}/{_ARCHIVE_NAME}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
            midpoint = batch.num_rows // 2
            yield from _split_large_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)]
            )
        elif batch.num_rows:
            yield batch
