"""Customer orders dataset: runs the layered job on transactional data using only configuration."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from nightledger.functions.bins import Bins
from nightledger.operators.validation import InRange, NotNull, OneOf
from nightledger.plans.dataset import Dataset

SCHEMA = (
    StructType()
    .add("o_orderkey", LongType())
    .add("o_custkey", LongType())
    .add("o_orderstatus", StringType())
    .add("o_totalprice", DoubleType())
    .add("o_orderdate", TimestampNTZType())
    .add("o_orderpriority", StringType())
)

PRICE_BANDS = Bins(
    "o_totalprice", (0, 100_000, 300_000, 450_000), ("Low", "Medium", "High")
)

ORDERS = Dataset(
    schema=SCHEMA,
    keys=("o_custkey",),
    recency=("o_orderdate", "o_orderkey"),
    rules=(
        InRange("o_totalprice", 5_000, 450_000),
        OneOf("o_orderstatus", ("F", "O")),
        NotNull("o_custkey"),
    ),
    derived={"price_band": PRICE_BANDS},
)
