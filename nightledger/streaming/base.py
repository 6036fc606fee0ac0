"""Base class and shared helpers for streaming jobs."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nightledger.sources.text_files import IdAllocator
from nightledger.storage import files
from nightledger.storage.scratch import scratch_scope
from nightledger.storage.tables import write_parquet


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and outputs under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._writing = threading.Lock()
        # A previous run may have stopped before catch_up completed.
        self._is_behind = True

    def start(
        self, stream: DataFrame, every: str | None = None, catch_up_seconds: float = 600
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        ``every`` is a trigger interval such as '1 minute'. Without it, the query processes the
        available input and stops. Awaiting the query without a timeout runs ``catch_up`` every
        ``catch_up_seconds``. It also runs when an awaited query terminates and on ``stop``.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        query = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint())
            .trigger(**trigger)
            .foreachBatch(self._process_and_clean_up)
            .start()
        )
        return _SyncOnStopQuery(query, self._catch_up_if_behind, catch_up_seconds)

    def checkpoint(self) -> str:
        """Return the query's checkpoint location."""
        return f"{self.folder}/checkpoints/{type(self).__name__}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that run before ``foreachBatch``, such as stateful aggregations."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. After a failure, it is replayed with the same rows and id."""

    def catch_up(self) -> None:
        """Run work that is too expensive for every micro-batch. Never overlaps with a batch."""

    def line_ids(self, batch_id: int) -> IdAllocator:
        """Return a line id allocator that continues from earlier batches; replays reuse ids."""
        path = f"{self.checkpoint()}.line_ids.json"

        def allocate_ids(count: int) -> int:
            state = json.loads(files.read_bytes(self.spark, path) or '{"next": 0}')
            first_id = (
                state["first"] if state.get("batch_id") == batch_id else state["next"]
            )
            new_state = {
                "batch_id": batch_id,
                "first": first_id,
                "next": first_id + count,
            }
            files.write_text(self.spark, path, json.dumps(new_state))
            return first_id

        return allocate_ids

    def _process_and_clean_up(self, batch: DataFrame, batch_id: int) -> None:
        with self._writing, scratch_scope():
            self._is_behind = True
            self.process(batch, batch_id)

    def _catch_up_if_behind(self) -> None:
        with self._writing:
            if self._is_behind:
                self.catch_up()
            self._is_behind = False


class _SyncOnStopQuery(StreamingQuery):
    def __init__(
        self, query: StreamingQuery, catch_up: Callable[[], None], seconds: float
    ) -> None:
        super().__init__(query._jsq)
        self._catch_up = catch_up
        self._seconds = seconds

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        while timeout is None and not super().awaitTermination(self._seconds):
            self._catch_up()
        terminated = super().awaitTermination(timeout)
        if not self.isActive:
            self._catch_up()
        return terminated

    def stop(self) -> None:
        super().stop()
        self._catch_up()


def batch_folder(batch_id: int) -> str:
    """Return the Parquet partition directory name for a micro-batch."""
    return f"micro_batch={batch_id}"


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> int:
    """Write a micro-batch to its own Parquet partition. A replay overwrites that partition."""
    return write_parquet(rows, f"{folder}/{batch_folder(batch_id)}")


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows written to a folder by ``append_batch``."""
    return spark.read.parquet(folder).drop("micro_batch")
