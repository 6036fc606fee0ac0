"""Sleep questionnaire dataset: one response per row, deduplicated to the latest per person."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from nightledger.functions.bins import Bins
from nightledger.operators.correlation import CorrelationTable
from nightledger.operators.factors import FactorImpact
from nightledger.operators.groups import GroupProfile
from nightledger.operators.validation import InRange, NotNull, OneOf
from nightledger.plans.dataset import Dataset

PERSON_ID_COLUMN = "person_id"
RISK_COLUMN = "sleep_disorder_risk"

# Columns are in questionnaire order.
SCHEMA = (
    StructType()
    .add(PERSON_ID_COLUMN, LongType())
    .add("age", LongType())
    .add("gender", StringType())
    .add("occupation", StringType())
    .add("bmi", DoubleType())
    .add("country", StringType())
    .add("sleep_duration_hrs", DoubleType())
    .add("sleep_quality_score", DoubleType())
    .add("rem_percentage", DoubleType())
    .add("deep_sleep_percentage", DoubleType())
    .add("sleep_latency_mins", LongType())
    .add("wake_episodes_per_night", LongType())
    .add("caffeine_mg_before_bed", LongType())
    .add("alcohol_units_before_bed", DoubleType())
    .add("screen_time_before_bed_mins", LongType())
    .add("exercise_day", LongType())
    .add("steps_that_day", LongType())
    .add("nap_duration_mins", LongType())
    .add("stress_score", DoubleType())
    .add("work_hours_that_day", DoubleType())
    .add("chronotype", StringType())
    .add("mental_health_condition", StringType())
    .add("heart_rate_resting_bpm", LongType())
    .add("sleep_aid_used", LongType())
    .add("shift_work", LongType())
    .add("room_temperature_celsius", DoubleType())
    .add("weekend_sleep_diff_hrs", DoubleType())
    .add("season", StringType())
    .add("day_type", StringType())
    .add("cognitive_performance_score", DoubleType())
    .add(RISK_COLUMN, StringType())
    .add("felt_rested", LongType())
)

# Ordered from lowest to highest risk.
RISK_LEVELS = ("Healthy", "Mild", "Moderate", "Severe")

# Validation rules for responses.
RULES = (
    InRange("age", 0, 120),
    InRange("bmi", 10, 60),
    InRange("sleep_duration_hrs", 0, 24),
    InRange("sleep_quality_score", 1, 10),
    InRange("heart_rate_resting_bpm", 30, 200),
    InRange("stress_score", 0, 10),
    OneOf("gender", ("Male", "Female", "Other")),
    OneOf("chronotype", ("Morning", "Evening", "Neutral")),
    OneOf("mental_health_condition", ("Healthy", "Anxiety", "Depression", "Both")),
    OneOf(RISK_COLUMN, RISK_LEVELS),
    OneOf("season", ("Spring", "Summer", "Autumn", "Winter")),
    OneOf("day_type", ("Weekday", "Weekend")),
    NotNull(PERSON_ID_COLUMN),
)

# Bins used to group respondents in reports.
BMI_BANDS = Bins(
    "bmi", (0, 18.5, 25, 30, 100), ("Underweight", "Normal", "Overweight", "Obese")
)
AGE_BANDS = Bins(
    "age", (0, 25, 35, 45, 55, 120), ("18-24", "25-34", "35-44", "45-54", "55+")
)
CAFFEINE_BANDS = Bins(
    "caffeine_mg_before_bed",
    (-1, 0, 100, 200, 500),
    ("None", "Low", "Moderate", "High"),
    right_closed=True,
)

DERIVED_COLUMNS = {
    "bmi_category": BMI_BANDS,
    "age_group": AGE_BANDS,
    "sleep_efficiency": "rem_percentage + deep_sleep_percentage",
    "caffeine_category": CAFFEINE_BANDS,
}

CATEGORICAL_COLUMNS = tuple(
    field.name for field in SCHEMA if field.dataType == StringType()
)

# Numeric columns included in the correlation matrix.
MEASURE_COLUMNS = tuple(
    name
    for name in SCHEMA.names
    if name
    not in (
        *CATEGORICAL_COLUMNS,
        PERSON_ID_COLUMN,
        "sleep_aid_used",
        "shift_work",
        "felt_rested",
    )
)
CORRELATIONS = CorrelationTable(MEASURE_COLUMNS, threshold=0.05)

# Outcome columns compared across groups, keyed by the output alias of their mean.
OUTCOMES = {
    "avg_sleep_quality": "sleep_quality_score",
    "avg_sleep_duration": "sleep_duration_hrs",
    "avg_cognitive_score": "cognitive_performance_score",
}

# Outcomes are compared across the levels of each of these factors.
LIFESTYLE_FACTORS = (
    "caffeine_category",
    "alcohol_units_before_bed",
    "screen_time_before_bed_mins",
    "exercise_day",
    "nap_duration_mins",
    "stress_score",
)
LIFESTYLE_IMPACT = FactorImpact(
    LIFESTYLE_FACTORS,
    OUTCOMES,
    level_orders={"caffeine_category": CAFFEINE_BANDS.labels},
    label="lifestyle_factor",
)

# Feature columns profiled for each risk level.
RISK_FEATURES = (
    "age",
    "bmi",
    "sleep_duration_hrs",
    "sleep_quality_score",
    "rem_percentage",
    "deep_sleep_percentage",
    "sleep_latency_mins",
    "wake_episodes_per_night",
    "caffeine_mg_before_bed",
    "alcohol_units_before_bed",
    "screen_time_before_bed_mins",
    "stress_score",
    "work_hours_that_day",
    "heart_rate_resting_bpm",
    "cognitive_performance_score",
)
RISK_PROFILE = GroupProfile(RISK_COLUMN, RISK_LEVELS, RISK_FEATURES, label="risk_level")

SLEEP = Dataset(
    schema=SCHEMA,
    keys=(PERSON_ID_COLUMN,),
    rules=RULES,
    derived=DERIVED_COLUMNS,
    gold={
        "gold_correlation_matrix": CORRELATIONS,
        "gold_lifestyle_impact": LIFESTYLE_IMPACT,
        "gold_risk_profiles": RISK_PROFILE,
    },
)
