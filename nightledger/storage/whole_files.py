"""Write many text files with custom file names, which Spark's writers do not support."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightledger.storage import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


def write_whole_files(df: DataFrame, folder: str, ending: str = "") -> int:
    """Create or overwrite one file per ``path`` under a folder and return the file count.

    Each file contains its ``text`` chunks ordered by ``place``, followed by ``ending``. Chunks are
    streamed from Spark's sort, so files can be any size. Each file is renamed to its final path
    only once complete, and other files are left untouched.
    """
    write = partial(
        _write_partition, uri=files.arrow_uri(df.sparkSession, folder), ending=ending
    )
    sorted_df = df.repartition("path").sortWithinPartitions("path", "place")
    encoded_df = sorted_df.select("path", col("text").cast("binary"))
    return sum(
        row.files for row in encoded_df.mapInArrow(write, "files bigint").collect()
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, ending: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    file_count = 0
    for path, file_chunks in groupby(chunks, key=itemgetter(0)):
        target = f"{root}/{path}"
        temp_path = f"{posixpath.dirname(target)}/.draft-{uuid.uuid4().hex}"
        file_system.create_dir(posixpath.dirname(target))
        with file_system.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.writelines(text for _, text in file_chunks)
            stream.write(ending.encode())
        file_system.move(temp_path, target)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})
