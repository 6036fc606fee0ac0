"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightledger.storage import files
from nightledger.storage.tables import save_and_count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    machine_folder = Path(tempfile.gettempdir()).as_uri()
    context.setCheckpointDir(
        files.TempFolder(spark, machine_folder, "nightledger").path
    )
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder in the shared one.

    It lasts until the enclosing ``scratch_scope`` ends, or else the application.
    """
    folder = files.TempFolder(spark, shared_root(spark), purpose)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders that the enclosed work makes, once it has stored its results."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows now, as a Parquet table in a scratch folder.

    Unlike a cache, the table survives the loss of executors, needs no release and fixes the
    result of non-deterministic steps for all of its readers.
    """
    return materialize_and_count(rows)[0]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """``materialize``, and the number of rows at no further cost."""
    return _materialize_in(rows, scratch_folder(rows.sparkSession, "step"))


def in_stored_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator of many stored steps, whose first argument is a DataFrame.

    It runs at once and leaves only its stored result behind. Each step's shuffle files go as soon
    as the step is stored, so the disk that it needs is that of its largest step, not their sum.
    """

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = scratch_folder(spark, operator.__name__.strip("_"))
        with scratch_scope(), _shuffle_cleanup(spark):
            return _materialize_in(operator(rows, *arguments, **options), folder)[0]

    return run


def _materialize_in(rows: DataFrame, parent: str) -> tuple[DataFrame, int]:
    folder = f"{parent}/rows"
    row_count = save_and_count(rows, folder, format="parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), row_count


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, unless the session has decided."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
