"""DuckDB SQL fragments for validating and deduplicating survey responses.

Names and thresholds are hardcoded on purpose. Importing them from the configuration would hide
configuration errors from the tests that compare the two.
"""

ANSWER_TYPES = {
    "person_id": "bigint",
    "age": "bigint",
    "gender": "string",
    "occupation": "string",
    "bmi": "double",
    "country": "string",
    "sleep_duration_hrs": "double",
    "sleep_quality_score": "double",
    "rem_percentage": "double",
    "deep_sleep_percentage": "double",
    "sleep_latency_mins": "bigint",
    "wake_episodes_per_night": "bigint",
    "caffeine_mg_before_bed": "bigint",
    "alcohol_units_before_bed": "double",
    "screen_time_before_bed_mins": "bigint",
    "exercise_day": "bigint",
    "steps_that_day": "bigint",
    "nap_duration_mins": "bigint",
    "stress_score": "double",
    "work_hours_that_day": "double",
    "chronotype": "string",
    "mental_health_condition": "string",
    "heart_rate_resting_bpm": "bigint",
    "sleep_aid_used": "bigint",
    "shift_work": "bigint",
    "room_temperature_celsius": "double",
    "weekend_sleep_diff_hrs": "double",
    "season": "string",
    "day_type": "string",
    "cognitive_performance_score": "double",
    "sleep_disorder_risk": "string",
    "felt_rested": "bigint",
}
ANSWER_COLUMNS = list(ANSWER_TYPES)
STRING_COLUMNS = [name for name in ANSWER_COLUMNS if ANSWER_TYPES[name] == "string"]
NUMERIC_COLUMNS = [name for name in ANSWER_COLUMNS if name not in STRING_COLUMNS]
MEASURES = [
    name
    for name in NUMERIC_COLUMNS
    if name not in ("person_id", "sleep_aid_used", "shift_work", "felt_rested")
]
OLD_FORM_ONLY_COLUMNS = ("nap_duration_mins", "room_temperature_celsius")
FEATURES = [
    name
    for name in MEASURES
    if name
    not in (
        "exercise_day",
        "steps_that_day",
        "weekend_sleep_diff_hrs",
        *OLD_FORM_ONLY_COLUMNS,
    )
]
COMMON_COLUMNS = [name for name in ANSWER_COLUMNS if name not in OLD_FORM_ONLY_COLUMNS]

DERIVED_NAMES = "bmi_category, age_group, sleep_efficiency, caffeine_category"

DERIVED_EXPRESSIONS = """
    CASE WHEN bmi >= 0 AND bmi < 18.5 THEN 'Underweight'
         WHEN bmi >= 18.5 AND bmi < 25 THEN 'Normal'
         WHEN bmi >= 25 AND bmi < 30 THEN 'Overweight'
         WHEN bmi >= 30 AND bmi < 100 THEN 'Obese' END AS bmi_category,
    CASE WHEN age BETWEEN 0 AND 24 THEN '18-24'
         WHEN age BETWEEN 25 AND 34 THEN '25-34'
         WHEN age BETWEEN 35 AND 44 THEN '35-44'
         WHEN age BETWEEN 45 AND 54 THEN '45-54'
         WHEN age BETWEEN 55 AND 119 THEN '55+' END AS age_group,
    rem_percentage + deep_sleep_percentage AS sleep_efficiency,
    CASE WHEN caffeine_mg_before_bed = 0 THEN 'None'
         WHEN caffeine_mg_before_bed BETWEEN 1 AND 100 THEN 'Low'
         WHEN caffeine_mg_before_bed BETWEEN 101 AND 200 THEN 'Moderate'
         WHEN caffeine_mg_before_bed BETWEEN 201 AND 500 THEN 'High' END AS caffeine_category"""

# Maps each quarantine reason to the predicate that a valid row must satisfy.
CHECKS = {
    "age out of range": "age BETWEEN 0 AND 120",
    "bmi out of range": "bmi BETWEEN 10 AND 60",
    "sleep_duration_hrs out of range": "sleep_duration_hrs BETWEEN 0 AND 24",
    "sleep_quality_score out of range": "sleep_quality_score BETWEEN 1 AND 10",
    "heart_rate_resting_bpm out of range": "heart_rate_resting_bpm BETWEEN 30 AND 200",
    "stress_score out of range": "stress_score BETWEEN 0 AND 10",
    "gender invalid value": "gender IN ('Male', 'Female', 'Other')",
    "chronotype invalid value": "chronotype IN ('Morning', 'Evening', 'Neutral')",
    "mental_health_condition invalid value": (
        "mental_health_condition IN ('Healthy', 'Anxiety', 'Depression', 'Both')"
    ),
    "sleep_disorder_risk invalid value": (
        "sleep_disorder_risk IN ('Healthy', 'Mild', 'Moderate', 'Severe')"
    ),
    "season invalid value": "season IN ('Spring', 'Summer', 'Autumn', 'Winter')",
    "day_type invalid value": "day_type IN ('Weekday', 'Weekend')",
    "person_id is null": "person_id IS NOT NULL",
}


def union_all(selects) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(selects)


def null_if_nan(expr: str) -> str:
    """Replace NaN with null. DuckDB prunes direct NaN checks, as Parquet statistics omit NaN."""
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def round_half_even(expr: str, decimals: int) -> str:
    """Build SQL that rounds half to even, treating values within 1e-9 of a midpoint as ties."""
    scale = 10**decimals
    floor_expr = f"floor(({expr}) * {scale})"
    return f"""(CASE
        WHEN abs(({expr}) - ({floor_expr} + 0.5) / {scale}) <= 1e-9 THEN {floor_expr} + abs({floor_expr} % 2)
        ELSE round(({expr}) * {scale}) END / {scale})"""


def cells(table: str, columns: list[str], id_columns: str = "") -> str:
    """Build SQL that unpivots numeric columns into ``column_name`` and ``x``."""
    return union_all(
        f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x, {id_columns} FROM {table}"
        for name in columns
    )


def checked(table: str, answer_columns: list[str] = ANSWER_COLUMNS) -> str:
    """Build SQL that replaces NaN with null and adds the quarantine and derived columns."""
    nan_replacements = ", ".join(
        f"{null_if_nan(name)} AS {name}"
        for name in answer_columns
        if ANSWER_TYPES[name] == "double"
    )
    reason_exprs = ", ".join(
        f"CASE WHEN {predicate} THEN NULL ELSE '{reason}' END"
        for reason, predicate in CHECKS.items()
    )
    return f"""
        SELECT * EXCLUDE (why), why <> '' AS _is_quarantined, why AS _quarantine_reason, {DERIVED_EXPRESSIONS}
        FROM (SELECT *, concat_ws('; ', {reason_exprs}) AS why
              FROM (SELECT * REPLACE ({nan_replacements}) FROM {table}))"""


def layers(
    checked_query: str, order_by: str = "_ingested_at DESC, row_seq DESC"
) -> str:
    """Build the ``checked``, ``latest`` and ``silver`` CTEs."""
    return f"""
    checked AS ({checked_query}),
    latest AS (
        SELECT * FROM checked
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {order_by}) = 1),
    silver AS (
        SELECT * EXCLUDE (_is_quarantined, _quarantine_reason)
        FROM latest WHERE NOT _is_quarantined)"""


WITH_RESPONSES = f"WITH {layers(checked('survey_responses'))}"

WITH_UPDATES = f"WITH {layers(checked('survey_updates', COMMON_COLUMNS))}"

WITH_BOTH_DELIVERIES = "WITH " + layers(
    f"""SELECT 'survey_responses' AS origin, * FROM ({checked("survey_responses")})
        UNION ALL BY NAME
        SELECT 'survey_updates' AS origin, * FROM ({checked("survey_updates", COMMON_COLUMNS)})""",
    "_ingested_at DESC, origin = 'survey_updates' DESC, row_seq DESC",
)

_ANSWER_CELLS = union_all(
    [
        f"SELECT row_seq, '{n}' AS name, {n}::DOUBLE AS x, NULL AS text FROM checked"
        for n in NUMERIC_COLUMNS
    ]
    + [
        f"SELECT row_seq, '{name}', NULL, {name} FROM checked"
        for name in STRING_COLUMNS
    ]
)

RULE_VIOLATIONS = f"""
    book AS (
        SELECT *, coalesce(CASE kind
            WHEN 'not_null' THEN column_name IN {ANSWER_COLUMNS}
            WHEN 'range' THEN column_name IN {NUMERIC_COLUMNS}
            WHEN 'set' THEN column_name IN {STRING_COLUMNS} END, false) AS is_usable
        FROM rule_book),
    breaches AS (
        SELECT row_seq, rule_id, rule_set
        FROM ({_ANSWER_CELLS}) JOIN book ON name = column_name
        WHERE is_usable AND (
            (x IS NULL AND text IS NULL)
            OR (kind = 'range' AND x < {null_if_nan("min_value")})
            OR (kind = 'range' AND x > {null_if_nan("max_value")})
            OR (kind = 'set' AND NOT coalesce(list_contains(allowed, text), false))))"""
