"""Statistical models fitted on each respondent's latest valid response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from nightledger.datasets.sleep import (
    MEASURE_COLUMNS,
    PERSON_ID_COLUMN,
    RISK_COLUMN,
    RISK_FEATURES,
    RISK_LEVELS,
    SLEEP,
)
from nightledger.models.discriminant import LinearDiscriminant
from nightledger.models.linear import (
    fit_least_squares,
    mahalanobis_distances,
    principal_components,
)
from nightledger.models.segments import assign_segments
from nightledger.plans.layers import to_silver
from nightledger.queries.tables import read_updates, read_valid_responses
from nightledger.storage.scratch import scratch_folder
from nightledger.storage.tables import read_parquet, write_parquet

SEGMENT_FEATURES = (
    "sleep_duration_hrs",
    "sleep_quality_score",
    "sleep_latency_mins",
    "wake_episodes_per_night",
    "deep_sleep_percentage",
    "stress_score",
)
SEGMENT_ITERATIONS = 20

HABITS = (
    "caffeine_mg_before_bed",
    "alcohol_units_before_bed",
    "screen_time_before_bed_mins",
    "exercise_day",
    "nap_duration_mins",
    "stress_score",
)

# The 99.9th percentile of the chi-squared distribution with one degree of freedom per feature.
UNUSUAL_DISTANCE = 37.7


def sleeper_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster respondents by sleep features, write the assignments and summarize each segment.

    Segments 1 to 4 are initialized from the four risk levels, so their IDs are stable across runs.
    """
    features_df = read_valid_responses(spark, data_dir).select(
        PERSON_ID_COLUMN, RISK_COLUMN, *SEGMENT_FEATURES
    )
    assignments_df = assign_segments(
        features_df, SEGMENT_FEATURES, RISK_COLUMN, RISK_LEVELS, SEGMENT_ITERATIONS
    )
    output_dir = output or scratch_folder(spark, "segments")
    write_parquet(assignments_df, output_dir)
    return (
        read_parquet(spark, output_dir, assignments_df.schema)
        .groupBy("segment_no")
        .agg(
            count("*").alias("member_count"),
            avg("sleep_duration_hrs").alias("avg_sleep_duration"),
            avg("sleep_quality_score").alias("avg_sleep_quality"),
            avg("stress_score").alias("avg_stress"),
            (count_if(col(RISK_COLUMN) == "Severe") / count("*")).alias("severe_share"),
        )
    )


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the measures' correlation matrix.

    The components reduce the 190 pairwise correlations to a few directions of variance. Rows with
    any missing measure are excluded.
    """
    return principal_components(
        read_valid_responses(spark, data_dir), MEASURE_COLUMNS, count=3
    )


def sleep_quality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each habit's per-unit effect on sleep quality, controlling for the other habits."""
    return fit_least_squares(
        read_valid_responses(spark, data_dir), HABITS, "sleep_quality_score"
    )


def risk_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk level classifier on the stored responses and score the incremental delivery.

    The incremental delivery's labels are not used in training. They are returned alongside the
    predictions to measure held-out accuracy.
    """
    model = LinearDiscriminant.fit(
        read_valid_responses(spark, data_dir), RISK_FEATURES, RISK_COLUMN, RISK_LEVELS
    )
    predictions_df = model.predict(to_silver(read_updates(spark, data_dir), SLEEP))
    return predictions_df.select(
        PERSON_ID_COLUMN, RISK_COLUMN, "prediction", "confidence"
    ).withColumnsRenamed({RISK_COLUMN: "actual_risk", "prediction": "predicted_risk"})


def unusual_response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid responses by squared Mahalanobis distance and flag multivariate outliers."""
    distances_df = mahalanobis_distances(
        read_valid_responses(spark, data_dir), PERSON_ID_COLUMN, RISK_FEATURES
    )
    return distances_df.withColumn(
        "is_unusual", col("squared_distance") > UNUSUAL_DISTANCE
    )
