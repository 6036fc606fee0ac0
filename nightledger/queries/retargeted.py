"""Queries that reuse the job and operators on orders, line items, parts and user events."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.datasets.orders import ORDERS
from nightledger.functions.bins import Bins
from nightledger.operators.correlation import compute_correlations
from nightledger.operators.dedup import keep_last
from nightledger.operators.enrichment import enrich
from nightledger.operators.factors import FactorImpact, compute_group_means
from nightledger.operators.groups import GroupProfile
from nightledger.operators.profiling import profile_columns
from nightledger.operators.quality import count_rule_failures
from nightledger.operators.validation import (
    QUARANTINE_REASON,
    InRange,
    NotNull,
    OneOf,
    destination,
)
from nightledger.queries.jobs import create_job
from nightledger.queries.tables import read_table, table_path
from nightledger.sources.deliveries import ParquetExport

LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")

LINE_RULES = (
    InRange("l_quantity", 1, 45),
    InRange("l_extendedprice", low=1_000),
    InRange("l_discount", 0, 0.08),
    OneOf("l_returnflag", ("A", "N", "R")),
    NotNull("l_partkey"),
)

QUANTITY_BANDS = Bins(
    "l_quantity", (0, 10, 30, 50), ("Small", "Medium", "Large"), right_closed=True
)
LINE_IMPACT = FactorImpact(
    factors=("l_returnflag", "l_linestatus", "l_linenumber", "quantity_band"),
    outcomes={"avg_price": "l_extendedprice", "avg_quantity": "l_quantity"},
    level_orders={"quantity_band": QUANTITY_BANDS.labels},
)

SIZE_BANDS = Bins("p_size", (1, 10, 25, 51), ("Small", "Medium", "Large"))

EVENT_TYPES = ("view", "click", "signup", "purchase", "error", "refund")
EVENT_PROFILE = GroupProfile("event_type", EVENT_TYPES, ["value"], label="event_type")


def orders_layered_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run bronze and silver on orders and return each customer's latest order and its destination.

    Only the configuration differs from the survey job; see
    ``nightledger.datasets.orders``.
    """
    job = create_job(spark, output, ORDERS)
    job.run(ParquetExport(spark, table_path(data_dir, "orders")))
    return job.store.rows().select(
        "o_orderkey", "o_custkey", "price_band", destination(), QUARANTINE_REASON
    )


def lineitem_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items that fail each range, allowed-value and not-null rule."""
    return count_rule_failures(read_table(spark, data_dir, "lineitem"), LINE_RULES)


def lineitem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distributions of the line item measures, including high-cardinality prices."""
    return profile_columns(
        read_table(spark, data_dir, "lineitem").select(*LINE_MEASURES)
    )


def lineitem_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the line item measures, with no minimum threshold."""
    return compute_correlations(read_table(spark, data_dir, "lineitem"), LINE_MEASURES)


def lineitem_factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and quantity by return flag, status, line number and quantity band."""
    line_items_df = enrich(
        read_table(spark, data_dir, "lineitem"), {"quantity_band": QUANTITY_BANDS}
    )
    return LINE_IMPACT.build(line_items_df)


def part_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part count and mean price for each size band."""
    parts_df = enrich(read_table(spark, data_dir, "part"), {"size_band": SIZE_BANDS})
    return compute_group_means(parts_df, ["size_band"], {"avg_price": "p_retailprice"})


def events_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of ``value`` per event type.

    Only each user's latest event of each type is included.
    """
    events_df = read_table(spark, data_dir, "events")
    latest_df = keep_last(
        events_df, ["user_id", "event_type"], ["ts", "event_id", "value"]
    )
    return EVENT_PROFILE.build(latest_df).drop("feature")
