"""Write text in the ``partitionBy`` folder layout, optimized for high-cardinality keys.

On a local or mounted disk, Spark's writer may spawn a process per file and folder to set
permissions, and the driver then renames them sequentially. On such disks, tasks instead write the
files directly, and a single rename commits them all.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif

from nightledger.storage import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's folder name placeholder for a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark escapes in partition folder names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_text_parts(df: DataFrame, key: str, folder: str) -> None:
    """Write ``line`` to ``<key>=<value>`` partitions in a new folder, one numbered part per task.

    Rows must be sorted within each Spark partition by ``key``, a string column.
    """
    spark = df.sparkSession
    if files.mounted_path(spark, folder) is None:
        df.select(key, "line").write.partitionBy(key).text(folder)
        return
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    temp_folder = files.TempFolder(
        spark, posixpath.dirname(folder.rstrip("/")) or ".", ".draft"
    )
    try:
        staging_path = f"{temp_folder.path}/parts"
        files.make_folder(spark, staging_path)
        write = partial(
            _write_partition, folder=files.mounted_path(spark, staging_path), key=key
        )
        partition_value = coalesce(nullif(key, lit("")), lit(DEFAULT_PARTITION_NAME))
        line_bytes = concat_ws("", "line", lit("\n")).cast("binary")
        encoded_df = df.select(partition_value.alias("name"), line_bytes.alias("text"))
        encoded_df.mapInArrow(write, "parts bigint").collect()
        files.move(spark, staging_path, folder)
    finally:
        temp_folder.remove()


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, key: str
) -> Iterator[pa.RecordBatch]:
    part_name = f"part-{TaskContext.get().partitionId():05d}.txt"
    file_count = 0
    for name, chunks in groupby(_concat_consecutive_rows(batches), key=itemgetter(0)):
        escaped = _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
        temp_path = Path(folder, f"{key}={escaped}", f".draft-{uuid.uuid4().hex}")
        temp_path.parent.mkdir(exist_ok=True)
        with temp_path.open("wb") as stream:
            stream.writelines(text for _, text in chunks)
        # A retried task overwrites its own part files.
        temp_path.replace(temp_path.with_name(part_name))
        file_count += 1
    yield pa.record_batch({"parts": [file_count]})


def _concat_consecutive_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate the ``text`` of consecutive rows with the same ``name`` within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        texts = batch["text"].to_numpy(zero_copy_only=False)
        ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield name, b"".join(texts[start:end])
