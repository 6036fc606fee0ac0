"""Linear discriminant analysis: a classifier trained in a single pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    zeroifnull,
)

from nightledger.functions.columns import item_at, sum_columns
from nightledger.models.scatter import (
    safe_inverse,
    scale_columns,
    compute_scatter_by_level,
    weighted_sum,
)

# A pairwise covariance matrix may not be positive definite; this floor makes it invertible.
MIN_EIGENVALUE = 1e-3


@dataclass(frozen=True)
class LinearDiscriminant:
    """A Gaussian classifier with per-class means and a shared covariance matrix.

    Missing feature values are ignored in training and imputed with the mean in prediction.
    """

    features: Sequence[str]
    classes: Sequence[str]
    centres: np.ndarray
    factors: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        classes: Sequence[str],
    ) -> Self:
        """Fit on labelled rows. An empty class is never predicted unless all classes are empty."""
        stats_by_class = compute_scatter_by_level(df, features, label_col, classes)
        observed = {
            name: stats for name, stats in stats_by_class.items() if stats.row_count
        } or stats_by_class
        class_stats = list(observed.values())
        counts = np.array([np.diag(stats.sizes) for stats in class_stats])
        means = np.array([stats.mean for stats in class_stats])
        within_scatter = sum(stats.products for stats in class_stats)

        inverse_counts = safe_inverse(counts.sum(axis=0))
        overall_means = (counts * means).sum(axis=0) * inverse_counts
        deviations = np.where(counts > 0, means - overall_means, 0.0)
        variances = (
            np.diag(within_scatter) + (counts * deviations**2).sum(axis=0)
        ) * inverse_counts
        scale_factors = safe_inverse(np.sqrt(variances))

        covariance = within_scatter * safe_inverse(
            sum(stats.sizes for stats in class_stats)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance * np.outer(scale_factors, scale_factors)
        )
        precision = (
            eigenvectors / np.maximum(eigenvalues, MIN_EIGENVALUE) @ eigenvectors.T
        )
        scaled_means = deviations * scale_factors
        weights = scaled_means @ precision
        priors = np.array([max(stats.row_count, 1) for stats in class_stats])
        intercepts = (
            np.log(priors / priors.sum()) - (weights * scaled_means).sum(axis=1) / 2
        )
        return cls(
            features, list(observed), overall_means, scale_factors, weights, intercepts
        )

    def predict(self, df: DataFrame, max_z_score: float = 6.0) -> DataFrame:
        """Add the most likely class as ``prediction`` and its probability as ``confidence``.

        Features are clipped to ``max_z_score`` standard deviations from their mean, so that a
        single outlier cannot determine the class.
        """
        z_scores = scale_columns(self.features, self.centres, self.factors)
        terms = [col(name) for name in z_scores]
        logits = (
            weighted_sum(weights, terms) + float(intercept)
            for intercept, weights in zip(self.intercepts, self.weights)
        )
        max_logit = array_max("_logits")
        class_index = array_position("_logits", max_logit).cast("int") - 1
        exp_sum = sum_columns(
            exp(get("_logits", i) - max_logit) for i in range(len(self.classes))
        )
        return (
            df.withColumns(
                {name: _clip_score(z_scores[name], max_z_score) for name in z_scores}
            )
            .withColumn("_logits", array(*logits))
            .withColumns(
                {
                    "prediction": item_at(self.classes, class_index),
                    "confidence": 1 / exp_sum,
                }
            )
            .drop("_logits", *z_scores)
        )


def _clip_score(z_score: Column, max_z_score: float) -> Column:
    return greatest(lit(-max_z_score), least(lit(max_z_score), zeroifnull(z_score)))
