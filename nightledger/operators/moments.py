"""Pairwise second moments of numeric columns, over the rows where both values are finite.

Twenty columns have 190 pairs. Built-in aggregates would need over a thousand buffer updates per
row, whereas matrix products on Arrow batches need four BLAS calls. Each task reduces its rows to
a few partial aggregates per group and pair, which Spark then merges. Similarly sized groups in a
batch are stacked and reduced together, so the number of calls does not grow with the group count.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its partial aggregates once it buffers this many groups, to bound memory use.
MAX_GROUPS_IN_TASK = 2_000

# A sum of squares that shrinks by this factor when centred indicates catastrophic cancellation.
_CANCELLATION = 1e-6

_RECORD = (
    "first int, second int, pair_count bigint, mean_1 double, mean_2 double, "
    "scatter_1 double, scatter_2 double, co_scatter double"
)


class _Moments(NamedTuple):
    """Stacked matrices: entry (g, i, j) describes column i in group g where i and j are finite."""

    size: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    co_scatter: np.ndarray


def pair_moments(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Return one row per group and column pair with complete observations, including self-pairs.

    ``first`` <= ``second`` are indices into ``columns``. ``pair_count`` counts the rows where both
    are finite, ``scatter_1`` and ``scatter_2`` are the sums of squared deviations from ``mean_1``
    and ``mean_2``, and ``co_scatter`` sums the products of the deviations. The scatter of a
    column that is constant on those rows is exactly 0.
    """
    group_cols = [] if by is None else [by]
    value_exprs = (
        col(column).cast("double").alias(f"_{i}") for i, column in enumerate(columns)
    )
    partial_schema = StructType(
        [*StructType.fromDDL(_RECORD), *(df.schema[name] for name in group_cols)]
    )
    reduce_fn = partial(_reduce_partition, width=len(columns))
    partials_df = df.select(*value_exprs, *group_cols).mapInArrow(
        reduce_fn, partial_schema
    )
    return _merge_records(partials_df, [*group_cols, "first", "second"])


def _merge_records(partials_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial aggregates, shifting by the largest one's mean to keep constant columns exact."""
    reference_means = max_by(struct("mean_1", "mean_2"), "pair_count").over(
        Window.partitionBy(keys)
    )
    return (
        partials_df.withColumn("pivot", reference_means)
        .groupBy(keys)
        .agg(*_merge_aggregates())
    )


@cache
def _merge_aggregates() -> tuple[Column, ...]:
    n = col("pair_count")
    delta_1, delta_2 = (
        col(mean) - col(f"pivot.{mean}") for mean in ("mean_1", "mean_2")
    )

    def merge_scatter(scatter_col: str, a: Column, b: Column) -> Column:
        shifted_scatter = F.sum(col(scatter_col) + n * a * b)
        return (shifted_scatter - F.sum(n * a) * F.sum(n * b) / F.sum(n)).alias(
            scatter_col
        )

    return (
        F.sum(n).alias("pair_count"),
        (F.max("pivot.mean_1") + F.sum(n * delta_1) / F.sum(n)).alias("mean_1"),
        (F.max("pivot.mean_2") + F.sum(n * delta_2) / F.sum(n)).alias("mean_2"),
        merge_scatter("scatter_1", delta_1, delta_1),
        merge_scatter("scatter_2", delta_2, delta_2),
        merge_scatter("co_scatter", delta_1, delta_2),
    )


def _reduce_partition(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of ``width`` double columns and an optional group key to partial aggregates."""
    buffer: dict[tuple, _Moments] = {}
    group_fields: list[pa.Field] = []
    for batch in batches:
        group_fields = list(batch.schema)[width:]
        for group_keys, values in _stack_groups(batch, width):
            with np.errstate(invalid="ignore", over="ignore"):
                moments = _summarize(values)
                buffer[group_keys] = (
                    _merge(buffer[group_keys], moments)
                    if group_keys in buffer
                    else moments
                )
            if sum(map(len, buffer)) >= MAX_GROUPS_IN_TASK:
                yield _to_record_batch(buffer, group_fields)
                buffer = {}
    if buffer:
        yield _to_record_batch(buffer, group_fields)


def _stack_groups(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the keys of similarly sized groups and their values as a (group, column, row) array.

    NaN represents both nulls and padding.
    """
    if batch.num_rows == 0:
        return
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns[:width]]
    )
    if batch.num_columns == width:
        yield (None,), values[np.newaxis]
        return
    encoded = batch.column(width).dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    sort_indices = np.argsort(codes, kind="stable")
    sizes = np.bincount(codes)
    starts = np.cumsum(sizes) - sizes
    size_buckets = np.frexp(sizes)[1]
    for bucket in np.unique(size_buckets):
        bucket_groups = np.flatnonzero(size_buckets == bucket)
        for chunk in np.array_split(
            bucket_groups, -(-len(bucket_groups) // MAX_GROUPS_IN_TASK)
        ):
            offsets = np.arange(sizes[chunk].max())
            row_indices = sort_indices.take(
                starts[chunk, np.newaxis] + offsets, mode="clip"
            )
            stack = np.where(
                offsets < sizes[chunk, np.newaxis],
                values.take(row_indices, axis=1),
                np.nan,
            )
            yield tuple(encoded.dictionary.take(chunk).to_pylist()), stack.swapaxes(
                0, 1
            )


def _summarize(values: np.ndarray) -> _Moments:
    moments, sum_squares = _compute_shifted_moments(values)
    # Recompute imprecise pairs: a column's first value may be a poor shift for a pair's complete rows.
    is_imprecise = moments.scatter < _CANCELLATION * sum_squares
    group, i, j = np.nonzero(np.triu(is_imprecise | _transpose_stack(is_imprecise), 1))
    pair_values = np.stack([values[group, i], values[group, j]], axis=1)
    both_finite = np.isfinite(pair_values).all(axis=1, keepdims=True)
    for matrix, recomputed in zip(
        moments, _compute_shifted_moments(np.where(both_finite, pair_values, np.nan))[0]
    ):
        matrix[group, i, j], matrix[group, j, i] = (
            recomputed[:, 0, 1],
            recomputed[:, 1, 0],
        )
    return moments


def _compute_shifted_moments(values: np.ndarray) -> tuple[_Moments, np.ndarray]:
    """Return the moments and the uncentred sums of squares of the shifted values."""
    is_finite = np.isfinite(values)
    shift = np.take_along_axis(values, is_finite.argmax(axis=2, keepdims=True), axis=2)
    shifted = np.where(is_finite, values - shift, 0.0)
    weights = is_finite.astype(np.float64)
    size = weights @ _transpose_stack(weights)
    sums = shifted @ _transpose_stack(weights)
    sum_squares = (shifted * shifted) @ _transpose_stack(weights)
    shifted_mean = sums / np.maximum(size, 1.0)
    moments = _Moments(
        size=size,
        mean=np.where(size > 0, shift + shifted_mean, 0.0),
        scatter=sum_squares - sums * shifted_mean,
        co_scatter=shifted @ _transpose_stack(shifted)
        - sums * _transpose_stack(shifted_mean),
    )
    return moments, sum_squares


def _merge(a: _Moments, b: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    size = a.size + b.size
    b_weight = b.size / np.maximum(size, 1.0)
    delta = b.mean - a.mean
    weighted_delta = a.size * b_weight * delta
    return _Moments(
        size=size,
        mean=a.mean + delta * b_weight,
        scatter=a.scatter + b.scatter + weighted_delta * delta,
        co_scatter=a.co_scatter
        + b.co_scatter
        + weighted_delta * _transpose_stack(delta),
    )


def _transpose_stack(stack: np.ndarray) -> np.ndarray:
    return stack.swapaxes(1, 2)


def _to_record_batch(
    buffer: dict[tuple, _Moments], group_fields: list[pa.Field]
) -> pa.RecordBatch:
    size, mean, scatter, co_scatter = (
        np.concatenate(stacks) for stacks in zip(*buffer.values())
    )
    group, i, j = np.nonzero(np.triu(size))
    arrays = {
        "first": i.astype(np.int32),
        "second": j.astype(np.int32),
        "pair_count": size[group, i, j].astype(np.int64),
        "mean_1": mean[group, i, j],
        "mean_2": mean[group, j, i],
        "scatter_1": scatter[group, i, j],
        "scatter_2": scatter[group, j, i],
        "co_scatter": co_scatter[group, i, j],
    }
    for field in group_fields:
        arrays[field.name] = pa.array(chain.from_iterable(buffer), field.type).take(
            group
        )
    return pa.RecordBatch.from_pydict(arrays)
