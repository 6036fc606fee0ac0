"""Columns that are derived from other columns of the same row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.functions.bins import Bins


def enrich(rows: DataFrame, derived: Mapping[str, Bins | str]) -> DataFrame:
    """Add derived columns, each a bin label or the result of a Spark SQL expression."""
    return rows.withColumns(
        {
            name: spec.label if isinstance(spec, Bins) else expr(spec)
            for name, spec in derived.items()
        }
    )
