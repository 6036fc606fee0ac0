"""DuckDB reference SQL for the queries in ``analyses``."""

from itertools import combinations

from nightledger.queries.tables_sql import (
    FEATURES,
    MEASURES,
    WITH_RESPONSES,
    WITH_UPDATES,
    cells,
    round_half_even,
    union_all,
)

_FACTORS = [
    "caffeine_category",
    "alcohol_units_before_bed",
    "screen_time_before_bed_mins",
    "exercise_day",
    "nap_duration_mins",
    "stress_score",
]
_OUTCOMES = ["sleep_quality_score", "sleep_duration_hrs", "cognitive_performance_score"]

_MEAN_OUTCOMES = f"""
    {round_half_even("avg(sleep_quality_score)", 2)} AS avg_sleep_quality,
    {round_half_even("avg(sleep_duration_hrs)", 2)} AS avg_sleep_duration,
    {round_half_even("avg(cognitive_performance_score)", 2)} AS avg_cognitive_score,
    count(*) AS sample_count"""


def correlation_sql(
    table: str, columns: list[str], threshold: float, by: str = ""
) -> str:
    """Build SQL for pairwise correlations. ``by`` is a grouping column with a trailing comma."""
    pairs = ", ".join(
        f"{{variable_1: '{a}', variable_2: '{b}', x: {a}::DOUBLE, y: {b}::DOUBLE}}"
        for a, b in combinations(columns, 2)
    )
    return f"""
        SELECT {by} variable_1, variable_2, {round_half_even("corr(x, y)", 4)} AS correlation,
               abs(correlation) AS abs_correlation, count(*) AS pair_count
        FROM (SELECT {by} unnest([{pairs}], recursive := true) FROM {table})
        WHERE isfinite(x) AND isfinite(y)
        GROUP BY {by} variable_1, variable_2
        HAVING min(x) < max(x) AND min(y) < max(y) AND abs_correlation >= {threshold}"""


def _lifestyle_impact_sql(factors: list[str]) -> str:
    return union_all(
        f"""SELECT '{factor}' AS lifestyle_factor, {factor}::VARCHAR AS factor_level,
                   {_MEAN_OUTCOMES}
            FROM silver WHERE {factor} IS NOT NULL GROUP BY {factor}"""
        for factor in factors
    )


_RISK_GROUPS = f"""
    SELECT risk_level, feature, count(person_id) AS sample_count, count(x) AS n, avg(x) AS mean,
           stddev_samp(x) AS std, var_pop(x) * count(x) AS scatter
    FROM (SELECT risk_level, unnest({FEATURES}) AS feature
          FROM unnest(['Healthy', 'Mild', 'Moderate', 'Severe']) AS levels(risk_level))
    LEFT JOIN ({cells("silver", FEATURES, "person_id, sleep_disorder_risk")})
        ON risk_level = sleep_disorder_risk AND feature = column_name
    GROUP BY ALL"""

# SQL for each gold table. Expects a relation named silver.
GOLD_TABLES = {
    "gold_correlation_matrix": (
        f"SELECT * EXCLUDE (pair_count) FROM ({correlation_sql('silver', MEASURES, 0.05)})"
    ),
    "gold_lifestyle_impact": _lifestyle_impact_sql(_FACTORS),
    "gold_risk_profiles": f"""
        SELECT risk_level, feature, {round_half_even("mean", 2)} AS mean_value,
               {round_half_even("std", 2)} AS std_value, sample_count
        FROM ({_RISK_GROUPS})""",
}

GOLD_CORRELATION_MATRIX = f"{WITH_RESPONSES} {GOLD_TABLES['gold_correlation_matrix']}"

GOLD_LIFESTYLE_IMPACT = f"{WITH_RESPONSES} {GOLD_TABLES['gold_lifestyle_impact']}"

GOLD_RISK_PROFILES = f"{WITH_RESPONSES} {GOLD_TABLES['gold_risk_profiles']}"

TOP_CORRELATIONS = f"""
    SELECT (row_number() OVER (ORDER BY abs_correlation DESC, variable_1, variable_2))::INTEGER
           AS position, *
    FROM ({GOLD_CORRELATION_MATRIX}) ORDER BY position LIMIT 5"""

CORRELATIONS_BY_COUNTRY = f"""{WITH_RESPONSES},
    located AS (SELECT * FROM silver WHERE country IS NOT NULL)
    {correlation_sql("located", MEASURES, 0.05, "country,")}"""

LIFESTYLE_IMPACT_MISSING_FACTOR = f"""{WITH_UPDATES}
    {_lifestyle_impact_sql([factor for factor in _FACTORS if factor != "nap_duration_mins"])}"""

OUTCOMES_BY_OCCUPATION = f"""{WITH_RESPONSES}
    SELECT occupation, shift_work, {_MEAN_OUTCOMES}
    FROM silver WHERE occupation IS NOT NULL AND shift_work IS NOT NULL GROUP BY ALL"""

_FACTOR_OUTCOME_ROWS = union_all(
    f"""SELECT '{factor}' AS lifestyle_factor, {factor}::VARCHAR AS level,
               '{outcome}' AS outcome, {outcome} AS y FROM silver"""
    for factor in _FACTORS
    for outcome in _OUTCOMES
)

LIFESTYLE_FACTOR_RANKING = f"""{WITH_RESPONSES},
    observations AS (
        SELECT *, avg(y) OVER (PARTITION BY lifestyle_factor, outcome) AS overall,
               avg(y) OVER (PARTITION BY lifestyle_factor, outcome, level) AS fitted
        FROM ({_FACTOR_OUTCOME_ROWS}) WHERE level IS NOT NULL AND y IS NOT NULL)
    SELECT lifestyle_factor, outcome, count(y) AS sample_count,
           count(DISTINCT level) AS level_count,
           CASE WHEN min(y) < max(y)
                THEN sum((fitted - overall) ** 2) / sum((y - overall) ** 2) END AS variance_share
    FROM (SELECT lifestyle_factor, unnest({_OUTCOMES}) AS outcome
          FROM unnest({_FACTORS}) AS factors(lifestyle_factor))
    LEFT JOIN observations USING (lifestyle_factor, outcome)
    GROUP BY ALL"""

RISK_FEATURE_SEPARATION = f"""{WITH_RESPONSES}, risk_groups AS ({_RISK_GROUPS})
    SELECT own.risk_level, feature, own.mean - healthy.mean AS mean_difference,
           mean_difference / nullif(sqrt(
               (own.scatter + healthy.scatter) / nullif(own.n + healthy.n - 2, 0)), 0)
               AS effect_size
    FROM risk_groups AS own JOIN risk_groups AS healthy USING (feature)
    WHERE healthy.risk_level = 'Healthy' AND own.risk_level <> 'Healthy'"""

RISK_PREVALENCE_BY_SEGMENT = f"""{WITH_RESPONSES}
    SELECT coalesce(ages, 'All') AS age_group, coalesce(weights, 'All') AS bmi_category,
           coalesce(genders, 'All') AS gender, count(*) AS sample_count,
           count(*) FILTER (sleep_disorder_risk IN ('Moderate', 'Severe')) AS at_risk_count,
           at_risk_count / sample_count AS at_risk_share,
           avg(sleep_efficiency) AS avg_sleep_efficiency
    FROM (SELECT coalesce(age_group, 'Unbinned') AS ages, gender AS genders,
                 coalesce(bmi_category, 'Unbinned') AS weights, sleep_disorder_risk,
                 sleep_efficiency
          FROM silver)
    GROUP BY CUBE (ages, weights, genders) HAVING count(*) > 0"""
