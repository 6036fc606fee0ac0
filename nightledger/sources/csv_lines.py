"""Parse CSV files provided as a DataFrame of lines: ``source_file``, ``line_id``, ``line``."""

import re
import zlib
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from nightledger.functions.columns import optimization_barrier, item_at, struct_array
from nightledger.functions.csv_text import (
    cell_text,
    parse_cell,
    has_broken_quoting,
    header_names,
    is_missing,
    parse_cell_columns,
    split_record,
)
from nightledger.functions.numbers import parse_digits, parse_double
from nightledger.operators.joins import join_lookup
from nightledger.storage.scratch import materialize_and_count

# Holds the rejection reason and raw text of a line; null for accepted lines.
REJECTED_COLUMN = "_rejected"

# Ordered from narrowest to widest; a column takes the widest type among its cells.
_INFERRED_TYPES = ("bigint", "double", "string")

# Approximate number of lines needed to justify a separate task.
_LINES_PER_TASK = 5_000


class _TypeGroup(NamedTuple):
    """The columns of one type, whose cells are converted together in the array column ``array``.

    One expression per column would make the generated method too large for the JVM to compile.
    """

    data_type: DataType
    names: list[str]
    array: str

    def map(self, func: Callable[[Column, DataType], Column]) -> Column:
        """Apply ``func(text, data_type)`` to each cell in the group."""
        return transform(self.array, lambda cell: func(cell_text(cell), self.data_type))

    def values(self) -> Column:
        """Extract and parse this group's values from a line's ``cells``."""
        indices = (f"places{self.array}[{i}]" for i in range(len(self.names)))
        cells = [expr(f"get(cells, {index})") for index in indices]
        return parse_cell_columns(cells, self.data_type).alias(self.array)


class CsvLines:
    """Parser for CSV files with one record per line, mapping columns to a schema by header name.

    Blank lines are skipped, and a file's first non-blank line is its header. Only headers are
    aggregated by file: data lines are parsed in their own partitions, so huge files cause no skew.
    ``manifest`` optionally limits the input to the files in its ``source_file`` column.

    Columns outside the schema are ignored, unless ``taken`` is given. They are then kept as
    strings, and renamed if they collide with a name in ``taken``.
    """

    def __init__(
        self,
        lines: DataFrame,
        schema: StructType,
        manifest: DataFrame | None = None,
        taken: Collection[str] | None = None,
    ) -> None:
        non_blank = lines.filter(trim("line") != "")
        observation = Observation()
        self._headers, file_count = materialize_and_count(
            _headers(non_blank, manifest, observation)
        )
        extra_columns = {} if taken is None else self._other_columns(schema, taken)
        extra_fields = (
            StructField(name, StringType()) for name in extra_columns.values()
        )
        self._schema = schema = StructType([*schema, *extra_fields])
        self._groups = [
            _TypeGroup(
                dtype,
                [f.name for f in schema if f.dataType == dtype],
                f"_of_type_{index}",
            )
            for index, dtype in enumerate(
                dict.fromkeys(field.dataType for field in schema)
            )
        ]
        header_by_column = {name: header for header, name in extra_columns.items()}

        def find_cell_indices(group: _TypeGroup) -> Column:
            headers = lit([header_by_column.get(name, name) for name in group.names])
            indices = transform(
                headers, lambda header: array_position("names", header) - 1
            )
            return indices.cast("array<int>")

        index_cols = {
            f"places{group.array}": find_cell_indices(group) for group in self._groups
        }
        layouts = self._headers.withColumns(
            {"width": size("names"), **index_cols}
        ).drop("names")
        self._lines = join_lookup(
            _repartition_if_needed(non_blank, **observation.get),
            layouts,
            file_count,
            ["source_file"],
            weight="line_count",
        ).filter(col("line_id") != col("header_id"))

    def records(self) -> DataFrame:
        """Return ``line_id``, ``source_file``, the parsed columns and ``_rejected`` for each line.

        Cells that are absent, marked as missing or invalid for their column's type are null.
        """
        columns = {
            name: f"{group.array}[{index}] AS `{name}`"
            for group in self._groups
            for index, name in enumerate(group.names)
        }
        rejected = when(isnotnull("problem"), struct("problem", "line")).alias(
            REJECTED_COLUMN
        )
        return (
            self._split()
            .select(
                "line_id",
                "source_file",
                rejected,
                *map(_TypeGroup.values, self._groups),
            )
            .selectExpr(
                "line_id",
                "source_file",
                *map(columns.get, self._schema.names),
                REJECTED_COLUMN,
            )
        )

    def rows(self) -> DataFrame:
        """Return the ``records`` of accepted lines."""
        return self.records().filter(isnull(REJECTED_COLUMN)).drop(REJECTED_COLUMN)

    def problems(self) -> DataFrame:
        """Report the data that ``rows`` drops: one row per rejected line and per unparseable cell.

        Returns ``line_id``, ``source_file``, ``problem``, ``column_name`` (empty for a whole
        line) and ``raw_text``.
        """
        is_rejected = isnotnull("problem")
        line = col("line")
        names = [""]
        reasons = [""]
        raw_texts = [F.array(when(is_rejected, line))]
        for group in self._groups:
            if not isinstance(group.data_type, StringType):
                reason = (
                    "bad number"
                    if isinstance(group.data_type, NumericType)
                    else "bad value"
                )
                names += group.names
                reasons += [reason] * len(group.names)
                raw_texts.append(group.map(_unparseable_text))
        return (
            self._split()
            .withColumn("cells", when(~is_rejected, col("cells")))
            .transform(self._with_groups, "line_id", "source_file", "problem", "line")
            .withColumn("texts", concat(*raw_texts))
            .select("*", posexplode_outer("texts").alias("place", "raw_text"))
            .filter(isnotnull("raw_text"))
            .select(
                "line_id",
                "source_file",
                coalesce("problem", item_at(reasons, "place")).alias("problem"),
                item_at(names, "place").alias("column_name"),
                "raw_text",
            )
        )

    def inferred_columns(self) -> DataFrame:
        """Infer each file's schema, using the narrowest type that fits all cells of a column.

        Returns ``source_file``, ``position``, ``column_name``, ``is_expected`` (the column is in
        the schema), ``inferred_type`` and ``missing_count``. As in dataframe libraries, integer
        columns with missing values are inferred as double.
        """
        keys = ["source_file", "place"]
        cell = get("cells", "place")
        type_rank = (
            when(col("is_missing"), _INFERRED_TYPES.index("double"))
            .when(parse_digits(cell).isNotNull(), _INFERRED_TYPES.index("bigint"))
            .when(parse_double(cell).isNotNull(), _INFERRED_TYPES.index("double"))
            .otherwise(_INFERRED_TYPES.index("string"))
        )
        column_stats = (
            self._split()
            .filter(isnull("problem"))
            .withColumn("place", explode(sequence(lit(0), col("width") - 1)))
            .withColumn("is_missing", is_missing(cell))
            .groupBy(keys)
            .agg(
                F.max(type_rank).alias("widest"),
                count_if("is_missing").alias("missing_count"),
            )
        )
        columns = self._headers.select(
            "*", posexplode("names").alias("place", "column_name")
        )
        return columns.join(column_stats, keys, "left").select(
            "source_file",
            (col("place") + 1).alias("position"),
            "column_name",
            col("column_name").isin(self._schema.names).alias("is_expected"),
            coalesce(item_at(_INFERRED_TYPES, "widest"), lit("string")).alias(
                "inferred_type"
            ),
            zeroifnull("missing_count").alias("missing_count"),
        )

    def _other_columns(
        self, schema: StructType, taken: Collection[str]
    ) -> dict[str, str]:
        """Map each header name that is not in the schema to an output column name."""
        headers = self._headers.select(explode("names").alias("heading")).distinct()
        extra_headers = headers.filter(~col("heading").isin(schema.names)).collect()
        reserved_names = [
            "line_id",
            "row_seq",
            "source_file",
            "micro_batch",
            *schema.names,
            *taken,
        ]
        return _normalize_column_names(
            sorted(row.heading for row in extra_headers), reserved_names
        )

    def _split(self) -> DataFrame:
        """Split lines into ``cells`` (null if the quoting is malformed) and add ``problem``."""
        line = col("line")
        cells = optimization_barrier(
            when(~has_broken_quoting(line), split_record(line))
        )
        problem = when(isnull("cells"), "broken quoting").when(
            size("cells") > col("width"), "too many cells"
        )
        return self._lines.withColumn("cells", cells).withColumn("problem", problem)

    def _with_groups(
        self, split_lines: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Arrange the ``cells`` of split lines into one array column per type group."""
        arrays = {
            group.array: transform(
                f"places{group.array}", lambda index: get("cells", index)
            )
            for group in self._groups
        }
        return split_lines.select(*passthrough_cols, inline(struct_array([arrays])))


def _normalize_column_names(
    headers: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Sanitize invalid or colliding names, adding a checksum that is stable across deliveries."""
    names = {}
    used_names = {name.lower() for name in reserved_names}
    for header in headers:
        name = header
        if not re.fullmatch(r"[^\W\d_]\w*", header) or header.lower() in used_names:
            checksum = f"{zlib.crc32(header.encode()):x}"
            name = "_".join(["x", *re.findall(r"\w+", header), checksum])
        names[header] = name
        used_names.add(name.lower())
    return names


def _headers(
    lines: DataFrame, manifest: DataFrame | None, observation: Observation
) -> DataFrame:
    """Extract each file's header, recording the line and read task counts in ``observation``."""
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines first.
    tasks = collect_set("task")
    headers = (
        lines.withColumn("task", spark_partition_id())
        .groupBy("source_file")
        .agg(
            F.min("line_id").alias("header_id"),
            header_names(min_by("line", "line_id")).alias("names"),
            count("*").alias("line_count"),
            array_min(tasks).alias("first_task"),
            array_max(tasks).alias("last_task"),
        )
    )
    if manifest is not None:
        headers = headers.join(manifest, "source_file", "left_semi")
    return headers.observe(
        observation,
        zeroifnull(F.sum("line_count")).alias("line_count"),
        zeroifnull(F.max("last_task") - F.min("first_task") + 1).alias("task_count"),
    ).drop("first_task", "last_task")


def _repartition_if_needed(
    lines: DataFrame, line_count: int, task_count: int
) -> DataFrame:
    """Repartition if too few partitions, e.g. from a gzip file, would leave most cores idle."""
    num_partitions = min(
        lines.sparkSession.sparkContext.defaultParallelism,
        line_count // _LINES_PER_TASK,
    )
    return (
        lines.repartition(num_partitions, "line_id")
        if num_partitions > 2 * task_count
        else lines
    )


def _unparseable_text(cell: Column, data_type: DataType) -> Column:
    return when(parse_cell(cell, data_type).isNull() & ~is_missing(cell), cell)
