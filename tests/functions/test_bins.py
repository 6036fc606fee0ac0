import math

import pandas as pd
import pytest

from nightledger.functions.bins import Bins
from tests.rows import apply_column_function

EDGES, LABELS = (0, 18.5, 25), ("low", "high")
BOUNDARY_VALUES = [
    -math.inf,
    -0.01,
    0.0,
    0.01,
    18.49,
    18.5,
    18.51,
    25.0,
    25.01,
    math.inf,
    math.nan,
    None,
]


@pytest.mark.parametrize("right_closed", [False, True])
def test_bins_match_pandas_cut(spark, right_closed):
    bins = Bins("value", EDGES, LABELS, right_closed)
    pandas_bins = pd.cut(
        pd.Series(BOUNDARY_VALUES, dtype=float),
        EDGES,
        labels=LABELS,
        right=right_closed,
    )
    labels = [None if pd.isna(label) else label for label in pandas_bins]
    assert (
        apply_column_function(spark, lambda _: bins.label, BOUNDARY_VALUES, "double")
        == labels
    )
    assert apply_column_function(
        spark, lambda _: bins.number, BOUNDARY_VALUES, "double"
    ) == list(pandas_bins.cat.codes + 1)


@pytest.mark.parametrize(
    ("edges", "labels"),
    [
        ((1,), ()),
        ((1, None), ("a",)),
        ((1, math.nan), ("a",)),
        ((1, 1), ("a",)),
        ((1, 3, 2), ("a", "b")),
        ((1, 2, 3), ("a",)),
    ],
)
def test_invalid_bins_raise_value_error(edges, labels):
    with pytest.raises(ValueError, match="value"):
        Bins("value", edges, labels)
