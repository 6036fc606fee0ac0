"""File utilities for the cluster's file system (local, HDFS or object store)."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyspark.sql import SparkSession

_HADOOP = "org.apache.hadoop.fs"

# On these stores, writes are atomic but renames are not.
_OBJECT_STORES = ("s3", "s3a", "gs")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI for ``pyarrow.fs``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a local or mounted disk, or None for other storage."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the relative paths of all files under a folder, including empty and hidden files."""
    local_path = mounted_path(spark, folder)
    if local_path and os.path.isdir(local_path):
        # Bypass the Hadoop API, which needs several JVM calls per entry.
        yield from _walk_mounted(local_path)
        return
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    pending = [("", hadoop_path)] if file_system.exists(hadoop_path) else []
    while pending:
        prefix, hadoop_path = pending.pop()
        for status in file_system.listStatus(hadoop_path):
            child = status.getPath()
            if status.isDirectory():
                pending.append((f"{prefix}{child.getName()}/", child))
            else:
                yield prefix + child.getName()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system. The target must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    target_path = _hadoop_class(spark, "Path")(target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.exists(source_path):
        raise FileNotFoundError(source)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8", "backslashreplace"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create or overwrite a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() in _OBJECT_STORES:
        _write_file(file_system, hadoop_path, content)
        return
    temp_path = _hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    _write_file(file_system, temp_path, content)
    if not file_system.rename(temp_path, hadoop_path):
        _rename_overwrite(spark, file_system, temp_path, hadoop_path)


class TempFolder:
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the temporary folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@lru_cache(maxsize=16)
def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"{_HADOOP}.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    root = re.match(r"([a-zA-Z][\w+.-]*:(//[^/]*)?)?", path)[0]
    return _file_system(spark, f"{root}/"), _hadoop_class(spark, "Path")(path)


@lru_cache(maxsize=16)
def _file_system(spark: SparkSession, root: str) -> JavaObject:
    file_system = _hadoop_class(spark, "Path")(root).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    # Bypass sidecar checksums, which would make manually edited files unreadable.
    if is_instance_of(
        spark.sparkContext._gateway, file_system, f"{_HADOOP}.ChecksumFileSystem"
    ):
        return file_system.getRawFileSystem()
    return file_system


def _walk_mounted(folder: str, prefix: str = "") -> Iterator[str]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _walk_mounted(entry.path, f"{prefix}{entry.name}/")
            elif entry.is_file():
                yield prefix + entry.name


def _write_file(
    file_system: JavaObject, hadoop_path: JavaObject, content: bytes
) -> None:
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def _rename_overwrite(
    spark: SparkSession, file_system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    """Rename over an existing file, which HDFS supports only through ``FileContext``."""
    options = _hadoop_class(spark, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(options, 1)
    overwrite[0] = options.OVERWRITE
    context_class = _hadoop_class(spark, "FileContext")
    context = context_class.getFileContext(file_system.getUri(), file_system.getConf())
    context.rename(source, target, overwrite)
