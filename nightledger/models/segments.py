"""K-means initialized from known groups, so that its segments are reproducible and comparable.

The k-means in ``pyspark.ml`` only supports randomized initialization.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col, get, lit

from nightledger.functions.columns import (
    optimization_barrier,
    item_at,
    alias_columns,
    index_of,
    sum_columns,
)
from nightledger.models.scatter import filter_complete_rows, scale_columns
from nightledger.operators.frames import unpivot_numeric
from nightledger.operators.spreads import sample_std, dispersion_aggregates
from nightledger.storage.scratch import materialize

# Centroid shifts below this are floating-point noise from the summation order.
_CONVERGENCE_TOLERANCE = 1e-13

Centres = Mapping[int, Sequence[float]]


def assign_segments(
    df: DataFrame,
    features: Sequence[str],
    seed_col: str,
    levels: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Cluster the complete rows with Lloyd's algorithm and add their final ``segment_no``.

    Features are standardized to zero mean and unit variance. Segment n is initialized to the mean
    of the rows whose ``seed_col`` is the n-th of ``levels``; a level without rows yields no
    segment. Ties go to the lower segment number, and an empty segment keeps its centroid. Each
    iteration aggregates a materialized table to one row per segment, so the query plan never grows.
    """
    complete_df = materialize(filter_complete_rows(df, features))
    z_scores = _standardize_features(complete_df, features)
    scaled_df = complete_df.withColumns(z_scores)
    mean_vector = array(*map(avg, z_scores))

    def compute_centroids(assigned_df: DataFrame) -> Centres:
        segment_means = assigned_df.groupBy("segment_no").agg(mean_vector).collect()
        return {
            segment: centroid
            for segment, centroid in sorted(segment_means)
            if segment > 0
        }

    centroids = compute_centroids(
        scaled_df.withColumn("segment_no", index_of(levels, col(seed_col)) + 1)
    )
    if not centroids:
        return complete_df.withColumn("segment_no", lit(None).cast("int"))
    distances = array(
        *(_squared_distance(list(z_scores), n) for n in range(len(centroids)))
    )
    nearest = item_at(
        centroids, array_position(distances, array_min(distances)).cast("int") - 1
    )

    def assign_to_nearest(current_centroids: Centres) -> DataFrame:
        # Pass the centroids as a column so the generated code stays the same and compiles once.
        coordinates = lit(
            [coord for centroid in current_centroids.values() for coord in centroid]
        )
        with_centroids_df = scaled_df.withColumn(
            "_centres", optimization_barrier(coordinates)
        )
        return with_centroids_df.withColumn("segment_no", nearest)

    for _ in range(iterations - 1):
        new_centroids = {**centroids, **compute_centroids(assign_to_nearest(centroids))}
        if all(
            np.allclose(
                new_centroids[n], centroids[n], rtol=0, atol=_CONVERGENCE_TOLERANCE
            )
            for n in centroids
        ):
            break
        centroids = new_centroids
    return assign_to_nearest(centroids).drop("_centres", *z_scores)


def _standardize_features(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    stats_df = (
        unpivot_numeric(df, features)
        .groupBy("column_no")
        .agg(*alias_columns(dispersion_aggregates("value")))
    )
    feature_stats = sorted(
        stats_df.select("column_no", "mean", sample_std().alias("std")).collect()
    )
    factors = (1 / stats.std if stats.std else 0.0 for stats in feature_stats)
    return scale_columns(features, (stats.mean for stats in feature_stats), factors)


def _squared_distance(columns: Sequence[str], centroid_index: int) -> Column:
    """Return the squared Euclidean distance to one centroid in the flattened ``_centres`` array."""
    indexed_columns = enumerate(columns, start=centroid_index * len(columns))
    return sum_columns(
        (col(column) - get("_centres", i)) ** 2 for i, column in indexed_columns
    )
