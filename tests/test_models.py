"""Test the models on small or degenerate inputs where the standard formulas do not apply."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nightledger.models.discriminant import LinearDiscriminant
from nightledger.models.linear import (
    fit_least_squares,
    mahalanobis_distances,
    principal_components,
)
from nightledger.models.segments import assign_segments
from nightledger.operators.frames import create_literal_df
from tests.compare import to_tuples, assert_same_rows


def make_df(spark, rows):
    return create_literal_df(spark, rows, "id int, x double, y double, label string")


@pytest.fixture
def points(spark):
    values = np.random.default_rng(8).normal(size=(40, 2))
    return make_df(spark, [(n, x, x + y, "a") for n, (x, y) in enumerate(values)])


def test_pca_excludes_constant_columns(points):
    components_df = principal_components(
        points.withColumn("flat", lit(0.1)), ["x", "flat"], 3
    )
    assert_same_rows(components_df, [(1, "x", 1.0, 1.0, 1.0, 40)])


def test_least_squares_handles_collinear_and_constant_features(spark):
    df = make_df(spark, [(n, 2.0 * n, 3.0 * n + 5, "a") for n in range(5)])
    fit = fit_least_squares(
        df.withColumn("flat", lit(0.1)), ["id", "x", "flat"], "y"
    ).collect()
    intercept, id_coef, x_coef, flat_coef = (term.coefficient for term in fit)
    assert (
        intercept,
        id_coef + 2 * x_coef,
        flat_coef,
        fit[0].r_squared,
    ) == pytest.approx((5, 3, 0, 1))


def test_r_squared_is_null_for_constant_target(points):
    fit_df = fit_least_squares(points.withColumn("y", lit(0.1)), ["x"], "y")
    assert_same_rows(fit_df, [("intercept", 0.1, None, 40), ("x", 0.0, None, 40)])


def test_mahalanobis_is_scale_invariant_and_ignores_zero_variance_directions(points):
    baseline_df = mahalanobis_distances(points, "id", ["x", "y"])
    assert sum(row.squared_distance for row in baseline_df.collect()) == pytest.approx(
        2 * 39
    )
    extended_df = points.withColumns(
        {"x": col("x") * 1e6, "sum": col("x") + col("y"), "flat": lit(0.1)}
    )
    assert_same_rows(
        mahalanobis_distances(extended_df, "id", ["flat", "x", "y", "sum"]), baseline_df
    )


def test_identical_rows_have_zero_distance(spark):
    df = make_df(spark, [(1, 0.1, 0.2, "a"), (2, 0.1, 0.2, "a")])
    assert_same_rows(mahalanobis_distances(df, "id", ["x", "y"]), [(1, 0.0), (2, 0.0)])


def test_too_few_complete_rows_give_empty_results(spark):
    one_complete_df = make_df(
        spark, [(1, 1.0, 2.0, "a"), (2, None, 1.0, "a"), (3, np.inf, 0.0, "a")]
    )
    incomplete_df = one_complete_df.filter(col("id") > 1)
    assert principal_components(one_complete_df, ["x", "y"], 3).isEmpty()
    assert mahalanobis_distances(one_complete_df, "id", ["x", "y"]).isEmpty()
    assert fit_least_squares(incomplete_df, ["x"], "y").isEmpty()
    assert assign_segments(
        incomplete_df, ["x", "y"], "label", ["a"], iterations=3
    ).isEmpty()


def test_overflow_error_includes_column_name(spark):
    df = make_df(spark, [(1, 1.0, 1e300, "a"), (2, 2.0, 0.0, "a")])
    with pytest.raises(OverflowError, match="^y has"):
        principal_components(df, ["x", "y"], 1)


def test_segmentation_breaks_ties_by_lowest_number_and_skips_absent_levels(spark):
    rows = [
        (1, -1.0, 5.0, "b"),
        (2, -1.0, 5.0, "c"),
        (3, 1.0, 5.0, "d"),
        (4, 1.0, 5.0, "other"),
    ]
    assigned_df = assign_segments(
        make_df(spark, rows), ["x", "y"], "label", "abcd", iterations=5
    )
    assert_same_rows(
        assigned_df.select("id", "segment_no"), [(1, 2), (2, 2), (3, 4), (4, 4)]
    )


def test_classifier_handles_nulls_extreme_values_and_unseen_classes(spark):
    low = [(n, n / 10, 0.1, "low") for n in range(6)]
    high = [(n, 5 + n / 10, None, "high") for n in range(4)]
    classes = ["never", "low", "high"]
    model = LinearDiscriminant.fit(
        make_df(spark, low + high), ["x", "y"], "label", classes
    )
    test_rows = [
        (1, 0.0, None, None),
        (2, 5.0, 9e9, "low"),
        (3, np.inf, 0.1, None),
        (4, *[None] * 3),
    ]
    scored_df = model.predict(make_df(spark, test_rows))
    assert to_tuples(scored_df.select("prediction")) == [
        ("low",),
        ("high",),
        ("high",),
        ("low",),
    ]
    assert all(0.5 <= row.confidence <= 1 for row in scored_df.collect())
