"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python records, embedded in the plan as a local relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_origin(
    dfs_by_name: Mapping[str, DataFrame], origin: str = "origin"
) -> DataFrame:
    """Apply ``union_by_name``, prepending a column with the name of each row's source table."""
    return union_by_name(
        *(df.select(lit(name).alias(origin), "*") for name, df in dfs_by_name.items())
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``column_no`` (0-based) and ``value`` (double).

    Unlike ``unpivot``, this identifies columns by index, which is cheaper to group by than a name.
    """
    values = array(*columns).cast("array<double>")
    return df.select(*keep, posexplode(values).alias("column_no", "value"))
