"""Principal components, least squares and Mahalanobis distances, all on complete rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from nightledger.functions.columns import sum_columns
from nightledger.models.scatter import (
    filter_complete_rows,
    compute_scatter,
    weighted_sum,
)
from nightledger.operators.frames import create_literal_df
from nightledger.storage.scratch import materialize

# An eigenvalue of a correlation matrix below this is rounding noise, not variance.
RANK_TOLERANCE = 1e-11


def principal_components(
    df: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Return the leading components of the correlation matrix, one row per component and column.

    Constant columns are excluded. Each component is signed so that its largest loading is positive.
    """
    scatter = compute_scatter(filter_complete_rows(df, columns), columns)
    non_constant = np.flatnonzero(scatter.inverse_norms)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter.correlation[np.ix_(non_constant, non_constant)]
    )
    records = []
    for component in range(1, min(count, len(non_constant)) + 1):
        eigenvalue, loadings = eigenvalues[-component], eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        variance_ratio = eigenvalue / len(non_constant)
        records += [
            (
                component,
                columns[index],
                eigenvalue,
                variance_ratio,
                loading,
                scatter.row_count,
            )
            for index, loading in zip(non_constant, loadings)
        ]
    return create_literal_df(
        df.sparkSession,
        records,
        "component int, measure string, eigenvalue double, explained_share double, "
        "loading double, sample_count bigint",
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target_col: str
) -> DataFrame:
    """Fit a linear regression with an intercept and return one row per term.

    Constant features get a coefficient of 0.
    """
    columns = [*features, target_col]
    scatter = compute_scatter(filter_complete_rows(df, columns), columns)
    schema = "term string, coefficient double, r_squared double, sample_count bigint"
    if scatter.row_count == 0:
        return create_literal_df(df.sparkSession, [], schema)

    # Solve on standardized features so that the numerical rank does not depend on their units.
    feature_corr = scatter.correlation[:-1, :-1]
    target_corr = scatter.correlation[:-1, -1]
    standardized_coefs = np.linalg.lstsq(
        feature_corr, target_corr, rcond=RANK_TOLERANCE
    )[0]
    target_norm = np.sqrt(scatter.products[-1, -1])
    slopes = standardized_coefs * scatter.inverse_norms[:-1] * target_norm
    intercept = scatter.mean[-1] - slopes @ scatter.mean[:-1]
    r_squared = min(standardized_coefs @ target_corr, 1.0) if target_norm > 0 else None
    terms = zip(["intercept", *features], [intercept, *slopes])
    return create_literal_df(
        df.sparkSession,
        ((*term, r_squared, scatter.row_count) for term in terms),
        schema,
    )


def mahalanobis_distances(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each complete row's key and ``squared_distance`` from the mean of all complete rows.

    Zero-variance directions are ignored. The result is empty with fewer than two complete rows.
    """
    complete_df = materialize(filter_complete_rows(df, columns).select(key, *columns))
    scatter = compute_scatter(complete_df, columns)
    if scatter.row_count < 2:
        return complete_df.select(key, lit(0.0).alias("squared_distance")).limit(0)

    eigenvalues, eigenvectors = np.linalg.eigh(scatter.correlation)
    has_variance = eigenvalues > RANK_TOLERANCE
    whitening = eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    # The triangular QR factor gives the same distances with half the terms.
    inverse_stds = scatter.inverse_norms * np.sqrt(scatter.row_count - 1)
    directions = np.linalg.qr(whitening.T, mode="r") * inverse_stds
    # There are no nulls, but zeroifnull marks the columns non-nullable, keeping codegen short.
    deviations = {
        name: zeroifnull(name) - float(mean)
        for name, mean in zip(columns, scatter.mean)
    }
    terms = [col(name) for name in deviations]
    distance = sum_columns(
        weighted_sum(direction, terms) ** 2 for direction in directions
    )
    return complete_df.withColumns(deviations).select(
        key, distance.cast("double").alias("squared_distance")
    )
