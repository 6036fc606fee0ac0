import math

import numpy as np
import pandas as pd
import pytest

from nightledger.operators.clipping import compute_sigma_clipped_ranges
from nightledger.operators.frames import create_literal_df
from nightledger.operators.profiling import (
    profile_columns,
    compute_batch_drift,
    preview,
    shape,
)
from nightledger.operators.quantiles import describe_distribution
from tests.brute_force import clip
from tests.compare import to_tuples, assert_same_rows


def test_quantiles_are_exact_for_groups_that_span_partitions(spark, as_if_huge):
    rng = np.random.default_rng(6)
    groups = {
        "distinct": rng.normal(1e6, 1, 500),
        "repeated": rng.integers(0, 4, 301).astype(float),
        "pair": np.array([1.0, 4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"first": 0, "low": 0.013, "median": 0.5, "high": 0.75, "last": 1}
    expected = [
        (name, len(x) + 1, len(x), x.mean(), x.std(ddof=1), x.min())
        + (*np.quantile(x, list(quantiles.values())), x.max())
        for name, x in groups.items()
    ]
    df = create_literal_df(spark, rows, "name string, x double")
    assert_same_rows(describe_distribution(df, ["name"], "x", quantiles), expected)


def test_profile_computes_statistics_only_for_non_null_numeric_values(spark):
    rows = [(1, None, "", 7.0), (2, None, None, None), (4, None, "b", None)]
    df = create_literal_df(spark, rows, "n int, gap double, text string, once double")
    expected = [
        ("n", "int", 3, 3, 7 / 3, math.sqrt(7 / 3), 1.0, 1.5, 2.0, 3.0, 4.0),
        ("gap", "double", 3, 0, *[None] * 7),
        ("text", "string", 3, 2, *[None] * 7),
        ("once", "double", 3, 1, 7.0, None, *[7.0] * 5),
    ]
    assert_same_rows(profile_columns(df), expected)


def test_profile_and_shape_handle_empty_input(spark):
    df = create_literal_df(spark, [], "n int, text string")
    expected = [("n", "int", 0, 0, *[None] * 7), ("text", "string", 0, 0, *[None] * 7)]
    assert_same_rows(profile_columns(df), expected)
    assert to_tuples(shape(df)) == [(0, 2)]


def test_preview_returns_first_rows_in_sort_order(spark):
    assert to_tuples(preview(spark.range(9, 0, -1), "id", 2)) == [(1,), (2,)]


def test_drift_detects_nulls_and_unit_mismatch_but_not_constant_columns(spark):
    rows = [
        ("hours", 1.0, 0.1),
        ("hours", 1.0, 0.1),
        ("minutes", 61.0, 0.1),
        ("empty", None, 0.1),
    ]
    df = create_literal_df(spark, rows, "batch string, x double, flat double")
    std = np.std([1, 1, 61], ddof=1)
    expected = [
        ("hours", "x", 2, 0.0, 1.0, -20 / std),
        ("minutes", "x", 1, 0.0, 61.0, 40 / std),
        ("empty", "x", 1, 1.0, None, None),
        ("hours", "flat", 2, 0.0, 0.1, None),
        ("minutes", "flat", 1, 0.0, 0.1, None),
        ("empty", "flat", 1, 0.0, 0.1, None),
    ]
    assert_same_rows(compute_batch_drift(df, "batch", ["x", "flat"]), expected)


def test_mean_of_opposite_infinities_is_null(spark):
    df = create_literal_df(
        spark, [("a", math.inf), ("a", -math.inf)], "batch string, x double"
    )
    assert_same_rows(
        compute_batch_drift(df, "batch", ["x"]), [("a", "x", 2, 0.0, None, None)]
    )


def test_sigma_clipping_iterates_until_each_column_converges(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(400),
            "ladder": [1e18, 1e9, 1e3, -np.inf, *rng.normal(size=396)],
            "uniform": rng.random(400),
            "flat": [0.1] * 399 + [5.0],
            "single": [3.0] + [np.nan] * 399,
            "empty": np.nan,
        }
    )
    expected = [(name, *clip(pdf[name].to_numpy())) for name in pdf]
    assert max(iterations for _, iterations, *_ in expected) > 3
    assert_same_rows(
        compute_sigma_clipped_ranges(spark.createDataFrame(pdf), list(pdf)), expected
    )


def test_sigma_clipping_rejects_threshold_that_could_drop_all_values(spark):
    with pytest.raises(ValueError, match="every value"):
        compute_sigma_clipped_ranges(spark.range(3), ["id"], deviations=0.5)
