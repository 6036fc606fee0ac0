"""Builders for small test inputs. All people, survey responses and log lines are synthetic."""

import csv
import io
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.datasets.sleep import SCHEMA, SLEEP
from nightledger.operators.frames import create_literal_df

LOADED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)

VALID_ANSWERS = {
    "person_id": 1,
    "age": 41,
    "gender": "Female",
    "occupation": "Baker",
    "bmi": 23.4,
    "country": "Chile",
    "sleep_duration_hrs": 6.75,
    "sleep_quality_score": 6.5,
    "rem_percentage": 21.5,
    "deep_sleep_percentage": 17.0,
    "sleep_latency_mins": 22,
    "wake_episodes_per_night": 2,
    "caffeine_mg_before_bed": 40,
    "alcohol_units_before_bed": 1.0,
    "screen_time_before_bed_mins": 45,
    "exercise_day": 0,
    "steps_that_day": 6200,
    "nap_duration_mins": 20,
    "stress_score": 5.5,
    "work_hours_that_day": 7.25,
    "chronotype": "Neutral",
    "mental_health_condition": "Healthy",
    "heart_rate_resting_bpm": 64,
    "sleep_aid_used": 0,
    "shift_work": 1,
    "room_temperature_celsius": 19.5,
    "weekend_sleep_diff_hrs": 0.75,
    "season": "Autumn",
    "day_type": "Weekend",
    "cognitive_performance_score": 68.0,
    "sleep_disorder_risk": "Mild",
    "felt_rested": 0,
}


def make_bronze_row(position: int, **overrides) -> dict:
    """Build a valid survey response with ingestion metadata, then apply the overrides."""
    metadata = {
        "_ingested_at": LOADED_AT,
        "_source_file": "march.csv",
        "_batch_id": "first",
    }
    return (
        {"row_seq": position}
        | VALID_ANSWERS
        | {"person_id": position}
        | metadata
        | overrides
    )


def bronze(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one bronze row per override dict; ``row_seq`` and the default IDs start at 1."""
    rows = (
        make_bronze_row(row_seq, **fields)
        for row_seq, fields in enumerate(overrides, start=1)
    )
    return create_literal_df(spark, (row.values() for row in rows), SLEEP.bronze_schema)


def make_csv_text(
    *overrides: dict, columns: Iterable[str] = tuple(SCHEMA.names)
) -> str:
    """Build CSV text with a header and one survey response per override dict."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(columns), extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(VALID_ANSWERS | fields for fields in overrides)
    return buffer.getvalue()


def record(
    msg: str = "Working",
    run: str = "0000000a",
    layer: str = "general",
    level: str = "INFO",
    ts: str = "2025-03-01 12:00:00",
) -> str:
    """Format a log line using the current layout."""
    return f"{ts} | {level:7} | {run} | {layer:7} | job.steps | main | {msg}"


def log(spark: SparkSession, *site_logs: Iterable[str]) -> DataFrame:
    """Build a DataFrame of log lines; ``site_id`` and each site's ``line_id`` start at 1."""
    rows = (
        (line_id, site_id, line)
        for site_id, site_log in enumerate(site_logs, start=1)
        for line_id, line in enumerate(site_log, start=1)
    )
    return create_literal_df(spark, rows, "line_id bigint, site_id bigint, line string")


def apply_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    """Apply a column function to Python values and return the results in input order."""
    input_df = create_literal_df(spark, zip(values), f"value {data_type}")
    # Without coalesce, the optimizer would evaluate this projection of literals and skip codegen.
    result_df = input_df.coalesce(1).select(column_fn(col("value")))
    return result_df.toArrow().column(0).to_pylist()
