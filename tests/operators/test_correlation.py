import subprocess
import sys
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from nightledger.datasets.sleep import CORRELATIONS
from nightledger.operators import moments
from nightledger.operators.correlation import CorrelationTable, compute_correlations
from nightledger.operators.frames import create_literal_df
from tests.compare import to_tuples, assert_same_rows
from tests.rows import bronze

COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture
def measures() -> pd.DataFrame:
    """Return correlated columns with missing values in different rows; one has a large offset."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + [0, 0, 0, 1e9]
    values[rng.random(values.shape) < 0.2] = np.nan
    values[[3, 5], [0, 1]] = [np.inf, -np.inf]
    groups = rng.choice(["big"] * 6 + ["small", "", "other"], size=len(values))
    return pd.DataFrame(values, columns=COLUMNS).assign(group=groups)


def compute_pandas_correlations(pdf: pd.DataFrame) -> list[tuple]:
    finite_pdf = pdf[COLUMNS].replace([np.inf, -np.inf], np.nan)
    matrix = finite_pdf.corr().round(4)
    return [
        (a, b, matrix[a][b], abs(matrix[a][b]), len(finite_pdf[[a, b]].dropna()))
        for a, b in combinations(COLUMNS, 2)
    ]


@pytest.mark.parametrize("partitions", [1, 9])
def test_correlations_use_rows_where_both_values_are_finite(
    spark, settings, measures, partitions
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.createDataFrame(measures).repartition(partitions)
    assert_same_rows(
        compute_correlations(df, COLUMNS), compute_pandas_correlations(measures)
    )


def test_grouped_correlations_match_pandas_when_tasks_flush_early(
    spark, settings, monkeypatch, measures
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(moments, "MAX_GROUPS_IN_TASK", 2)
    groups = measures.groupby("group")
    expected = [
        (name, *pair)
        for name, group_pdf in groups
        for pair in compute_pandas_correlations(group_pdf)
    ]
    assert_same_rows(
        compute_correlations(spark.createDataFrame(measures), COLUMNS, by="group"),
        expected,
    )


def test_thousands_of_groups_are_summarized_in_few_calls(monkeypatch):
    rng = np.random.default_rng(6)
    groups = np.where(rng.random(30_000) < 1 / 3, 0, rng.integers(1, 5000, 30_000))
    pdf = pd.DataFrame(rng.normal(size=(30_000, 2)), columns=["a", "b"]).assign(
        group=groups
    )
    summarize_spy = Mock(wraps=moments._summarize)
    monkeypatch.setattr(moments, "_summarize", summarize_spy)

    batches = moments._reduce_partition(
        iter([pa.RecordBatch.from_pandas(pdf)]), width=2
    )

    pairs_pdf = (
        pa.Table.from_batches(batches)
        .to_pandas()
        .query("first < second")
        .sort_values("group")
    )
    centered_pdf = pdf[["a", "b"]] - pdf.groupby("group").transform("mean")
    assert pairs_pdf.co_scatter.tolist() == pytest.approx(
        centered_pdf.prod(axis=1).groupby(groups).sum()
    )
    assert summarize_spy.call_count < 10


def test_constant_columns_are_skipped_without_error(spark):
    responses = [
        {"age": age, "bmi": bmi} for age, bmi in [(20, 20.0), (30, 26.0), (40, 23.0)]
    ]
    assert to_tuples(CORRELATIONS.build(bronze(spark, *responses))) == [
        ("age", "bmi", 0.5, 0.5)
    ]


def test_pair_is_skipped_when_one_column_is_constant_over_complete_rows(spark):
    rows = [(123.456, None), *((0.1, float(n)) for n in range(50))]
    df = create_literal_df(spark, rows, "a double, b double")
    assert compute_correlations(df, ["a", "b"]).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0)], [(1.0, 2.0), (2.0, None), (None, 3.0)]]
)
def test_pair_is_skipped_with_fewer_than_two_complete_rows(spark, rows):
    assert compute_correlations(
        create_literal_df(spark, rows, "a double, b double"), ["a", "b"]
    ).isEmpty()


def test_threshold_applies_to_rounded_absolute_correlation(spark):
    x = np.array([1.0, -1, 1, -1])
    noise = np.array([1.0, 1, -1, -1])
    coefficients = {"kept": -0.04996, "dropped": 0.04994}
    columns = {
        name: r * x + np.sqrt(1 - r * r) * noise for name, r in coefficients.items()
    }
    df = spark.createDataFrame(pd.DataFrame({"x": x} | columns))
    pairs_df = compute_correlations(df, df.columns, threshold=0.05).where(
        "variable_1 = 'x'"
    )
    assert to_tuples(pairs_df) == [("x", "kept", -0.05, 0.05, 4)]


def test_strongest_correlations_rank_first_with_ties_broken_by_name(spark):
    rows = [(n, -n, 2 * n, n % 2) for n in range(6)]
    df = create_literal_df(spark, rows, "z int, b int, a int, weak int")
    assert to_tuples(CorrelationTable(df.columns).strongest(df, 3)) == [
        (1, "b", "a", -1.0, 1.0),
        (2, "z", "a", 1.0, 1.0),
        (3, "z", "b", -1.0, 1.0),
    ]


def test_partition_reducer_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['nightledger'] = None; pickle.load(sys.stdin.buffer)"
    pickled_reducer = cloudpickle.dumps(moments._reduce_partition)
    subprocess.run([sys.executable, "-c", script], input=pickled_reducer, check=True)
