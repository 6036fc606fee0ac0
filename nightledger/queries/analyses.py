"""Gold tables and other analyses of each person's latest valid response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from nightledger.datasets.sleep import (
    CORRELATIONS,
    LIFESTYLE_IMPACT,
    OUTCOMES,
    RISK_COLUMN,
    RISK_PROFILE,
    SLEEP,
)
from nightledger.functions.numbers import null_if_nan
from nightledger.operators.correlation import compute_correlations
from nightledger.operators.factors import compute_group_means
from nightledger.plans.layers import to_silver
from nightledger.queries.jobs import create_job
from nightledger.queries.tables import read_updates, read_valid_responses


def _publish_gold_table(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    job = create_job(spark, output)
    job.publish(name, read_valid_responses(spark, data_dir))
    return job.gold(name)


def gold_correlation_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return pairwise correlations between all measures, excluding weak ones.

    Uses pairwise deletion, so a missing value in one column does not exclude the row from other
    column pairs.
    """
    return _publish_gold_table(spark, data_dir, "gold_correlation_matrix", output)


def gold_lifestyle_impact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the mean sleep outcomes for each lifestyle factor level.

    Each factor is analyzed separately. ``sleep_quality_regression`` controls for the others.
    """
    return _publish_gold_table(spark, data_dir, "gold_lifestyle_impact", output)


def gold_risk_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the mean and standard deviation of each feature by risk level.

    Includes every level and feature, even for empty groups, so reports get a stable table shape.
    """
    return _publish_gold_table(spark, data_dir, "gold_risk_profiles", output)


def top_correlations(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` strongest correlations between measures."""
    return CORRELATIONS.strongest(read_valid_responses(spark, data_dir), count)


def correlations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations for each country.

    No minimum sample size is enforced, so check ``pair_count`` for countries with few responses.
    """
    with_country_df = read_valid_responses(spark, data_dir).filter(
        "country IS NOT NULL"
    )
    return compute_correlations(
        with_country_df, CORRELATIONS.columns, CORRELATIONS.threshold, by="country"
    )


def lifestyle_impact_missing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lifestyle impact table from only the updates, which have no nap column."""
    return LIFESTYLE_IMPACT.build(to_silver(read_updates(spark, data_dir), SLEEP))


def outcomes_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sleep outcomes by occupation and shift work status."""
    keys = ["occupation", "shift_work"]
    return compute_group_means(read_valid_responses(spark, data_dir), keys, OUTCOMES)


def lifestyle_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each outcome's variance explained by each lifestyle factor.

    Includes ``level_count`` because high-cardinality factors explain some variance by chance.
    """
    return LIFESTYLE_IMPACT.variance_shares(read_valid_responses(spark, data_dir))


def risk_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk level's feature means against the healthy baseline.

    The effect size is unitless, so it is comparable across features.
    """
    return RISK_PROFILE.separation(
        read_valid_responses(spark, data_dir), baseline="Healthy"
    )


def risk_prevalence_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of moderate or severe risk by age, BMI and gender, with all subtotals.

    Rolled-up dimensions are labeled 'All', and values outside every bin are labeled 'Unbinned'.
    """
    segments = ["age_group", "bmi_category", "gender"]
    at_risk_count = count_if(col(RISK_COLUMN).isin("Moderate", "Severe"))
    return (
        read_valid_responses(spark, data_dir)
        .fillna("Unbinned", segments)
        .cube(segments)
        .agg(
            F.count("*").alias("sample_count"),
            at_risk_count.alias("at_risk_count"),
            (at_risk_count / F.count("*")).alias("at_risk_share"),
            null_if_nan(avg("sleep_efficiency")).alias("avg_sleep_efficiency"),
        )
        .fillna("All", segments)
    )
