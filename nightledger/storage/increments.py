"""A merge-on-read Parquet table that supports incremental updates without a full rewrite."""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.storage import files
from nightledger.storage.tables import write_parquet

# At this many parts, the small ones are compacted into the next increment.
MAX_PARTS = 16


@dataclass
class Manifest:
    """Table metadata: the latest increment number, active parts with row counts, and the schema."""

    number: int = -1
    parts: dict[str, int] = field(default_factory=dict)
    columns: dict = field(default_factory=StructType().jsonValue)

    @property
    def row_count(self) -> int:
        """The total number of rows in the active parts."""
        return sum(self.parts.values())

    @property
    def schema(self) -> StructType:
        """The table schema, including every column added so far."""
        return StructType.fromJson(self.columns)


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as increments, which ``combine`` merges on read.

    ``combine`` may keep the latest row per key (an upsert) or sum counters; it must accept its own
    output as input. Write cost scales with the size of the increment, not the table. An increment
    is committed by replacing the manifest, so an interrupted write leaves the table unchanged.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    combine: Callable[[DataFrame], DataFrame]
    writer_options: Mapping[str, int] = field(default_factory=dict)

    def manifest(self) -> Manifest | None:
        """Return the current manifest, or None if the table does not exist."""
        content = files.read_bytes(self.spark, self._manifest_path)
        return Manifest(**json.loads(content)) if content else None

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self._commit(Manifest(columns=schema.jsonValue()))

    def withdraw(self) -> None:
        """Logically drop the table by truncating its manifest."""
        files.write_text(self.spark, self._manifest_path, "")

    def increments(self) -> DataFrame | None:
        """Return all stored rows without merging them, or None if there are no increments."""
        manifest = self.manifest() or Manifest()
        return self._scan(list(manifest.parts), manifest) if manifest.parts else None

    def newest(self) -> DataFrame:
        """Return the rows of the latest increment, including any compacted into it."""
        manifest = self.manifest()
        return self._scan([max(manifest.parts)], manifest)

    def read(self) -> DataFrame:
        """Return the merged contents of the table."""
        increments_df = self.increments()
        if increments_df is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return self.combine(increments_df)

    def has(self, increment_id: int) -> bool:
        """Return whether the given increment has been committed."""
        return increment_id <= (self.manifest() or Manifest()).number

    def add(self, df: DataFrame, increment_id: int | None = None) -> None:
        """Commit an increment, which may omit or add columns but not change their types.

        Streams pass their batch ID as ``increment_id``, so that replayed batches are ignored.
        """
        manifest = self.manifest() or Manifest()
        increment_id = manifest.number + 1 if increment_id is None else increment_id
        if increment_id <= manifest.number:
            return
        schema = merge_schemas(manifest.schema, df.schema)
        to_compact = _parts_to_compact(manifest.parts)
        if to_compact:
            existing_df = self._scan(to_compact, manifest)
            df = self.combine(existing_df.unionByName(df, allowMissingColumns=True))

        part_name = f"part-{increment_id:010d}"
        parts = {
            part: size
            for part, size in manifest.parts.items()
            if part not in to_compact
        }
        parts[part_name] = write_parquet(
            df, f"{self.folder}/{part_name}", **self.writer_options
        )
        self._commit(Manifest(increment_id, parts, schema.jsonValue()))

    def obsolete_parts(self) -> list[str]:
        """List part folders superseded by compaction. They are retained for in-flight readers."""
        active = (self.manifest() or Manifest()).parts
        return [
            f"{self.folder}/{name}"
            for name in files.list_names(self.spark, self.folder)
            if name.startswith("part-")
            and name not in active
            and name < max(active, default="")
        ]

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/_manifest.json"

    def _commit(self, manifest: Manifest) -> None:
        files.write_text(self.spark, self._manifest_path, json.dumps(asdict(manifest)))

    def _scan(self, parts: list[str], manifest: Manifest) -> DataFrame:
        reader = self.spark.read.schema(manifest.schema)
        return reader.parquet(*(f"{self.folder}/{part}" for part in parts))


def merge_schemas(current: StructType, incoming: StructType) -> StructType:
    """Append new columns to a schema. Reject type changes, which prevent reading parts together."""
    columns = {column.name.lower(): column for column in current}
    for column in incoming:
        existing = columns.setdefault(column.name.lower(), column)
        old_type = existing.dataType.simpleString()
        new_type = column.dataType.simpleString()
        if old_type != new_type:
            raise ValueError(
                f"{column.name} is stored as {old_type} and cannot take {new_type}"
            )
    return StructType(list(columns.values()))


def _parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Select parts to compact at ``MAX_PARTS``, skipping old ones larger than all newer ones combined."""
    if len(parts) < MAX_PARTS:
        return []
    sizes = list(parts.values())
    start = 0
    while start < MAX_PARTS // 2 and sizes[start] > sum(sizes[start + 1 :]):
        start += 1
    return list(parts)[start:]
