import math

import pytest
from pyspark.sql.functions import lit

from nightledger.operators.factors import FactorImpact, compute_group_means
from nightledger.operators.frames import create_literal_df
from nightledger.operators.groups import GroupProfile, add_value_counts
from tests.compare import to_tuples, assert_same_rows

MEANS = {"mean_y": "y"}
PROFILE = GroupProfile("size", ["small", "large", "huge"], ["y", "dose"])


@pytest.fixture
def rows(spark):
    records = [
        ("small", 10, 0.5, 1.0),
        ("small", 10, 0.5, 3.0),
        ("small", 9, 4.0, None),
        ("large", 9, 4.0, 8.0),
        (None, None, 4.0, 0.25),
    ]
    return create_literal_df(
        spark, records, "size string, minutes int, dose double, y double"
    )


def test_levels_are_sorted_by_factor_then_label_order_or_value(rows):
    impact = FactorImpact(
        ["size", "minutes", "dose"], MEANS, {"size": ["small", "large"]}
    )
    assert to_tuples(impact.build(rows)) == [
        ("size", "small", 2.0, 3),
        ("size", "large", 8.0, 1),
        ("minutes", "9", 8.0, 2),
        ("minutes", "10", 2.0, 2),
        ("dose", "0.5", 2.0, 2),
        ("dose", "4.0", 4.12, 3),
    ]


def test_factor_can_also_be_an_outcome(rows):
    impact_df = FactorImpact(["minutes", "dose"], {"mean_dose": "dose"}).build(rows)
    assert [row.mean_dose for row in impact_df.collect()] == [4.0, 0.5, 0.5, 4.0]


def test_skips_missing_factors_and_raises_if_all_are_missing(rows):
    impact_df = FactorImpact(["colour", "size"], MEANS).build(rows)
    assert [row.factor_level for row in impact_df.collect()] == ["large", "small"]
    with pytest.raises(ValueError, match="colour"):
        FactorImpact(["colour"], MEANS).build(rows)


def test_group_means_exclude_rows_with_null_keys(rows):
    expected = [("small", 10, 2.0, 2), ("small", 9, None, 1), ("large", 9, 8.0, 1)]
    assert_same_rows(compute_group_means(rows, ["size", "minutes"], MEANS), expected)


def test_variance_shares_are_null_for_no_rows_or_zero_variance(rows):
    df = rows.withColumns({"empty": lit(None).cast("int"), "flat": lit(0.1)})
    shares_df = FactorImpact(
        ["size", "empty"], {"a": "y", "b": "flat"}
    ).variance_shares(df)
    expected = [
        ("size", "y", 3, 2, 24 / 26),
        ("size", "flat", 4, 2, None),
        ("empty", "y", 0, 0, None),
        ("empty", "flat", 0, 0, None),
    ]
    assert_same_rows(shares_df, expected)


def test_profile_includes_every_level_and_counts_rows_with_nulls(rows):
    assert to_tuples(PROFILE.build(rows)) == [
        ("small", "y", 2.0, 1.41, 3),
        ("small", "dose", 1.67, 2.02, 3),
        ("large", "y", 8.0, None, 1),
        ("large", "dose", 4.0, None, 1),
        ("huge", "y", None, None, 0),
        ("huge", "dose", None, None, 0),
    ]


def test_separation_uses_pooled_standard_deviation(rows):
    expected = [
        ("large", "y", 6.0, 6 / math.sqrt(2)),
        ("large", "dose", 7 / 3, (7 / 3) / math.sqrt(49 / 12)),
        ("huge", "y", None, None),
        ("huge", "dose", None, None),
    ]
    assert_same_rows(PROFILE.separation(rows, baseline="small"), expected)


def test_retracted_value_counts_do_not_affect_profile(rows):
    outliers_df = rows.withColumns({"y": lit(1e200), "dose": lit(math.inf)})
    added_df = PROFILE.value_counts(
        rows.union(outliers_df).withColumn("weight", lit(1)), "weight"
    )
    retracted_df = PROFILE.value_counts(
        outliers_df.withColumn("weight", lit(-1)), "weight"
    )
    net_counts_df = add_value_counts(added_df.union(retracted_df))
    assert to_tuples(PROFILE.from_value_counts(net_counts_df)) == to_tuples(
        PROFILE.build(rows)
    )
