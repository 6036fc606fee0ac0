"""DuckDB reference SQL for the exact results of ``profiles``."""

from nightledger.queries.tables_sql import (
    ANSWER_TYPES,
    CHECKS,
    DERIVED_NAMES,
    MEASURES,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    WITH_RESPONSES,
    cells,
    union_all,
)


def profile_sql(table: str, column_types: dict[str, str]) -> str:
    """Build SQL that profiles each column in a mapping of column name to data type."""
    return union_all(
        f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count,
                   count({name}) AS non_null_count, avg(x) AS mean_value,
                   stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
                   quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
            FROM (SELECT *, {"NULL" if dtype == "string" else name}::DOUBLE AS x FROM {table})"""
        for name, dtype in column_types.items()
    )


RAW_PREVIEW = f"""{WITH_RESPONSES}
    SELECT * EXCLUDE (_is_quarantined, _quarantine_reason, {DERIVED_NAMES})
    FROM checked ORDER BY row_seq LIMIT 5"""

RAW_PROFILE_REPORT = WITH_RESPONSES + profile_sql("checked", ANSWER_TYPES)

CATEGORY_VALUE_COUNTS = WITH_RESPONSES + union_all(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count,
               count(*) / sum(count(*)) OVER () AS share,
               {CHECKS.get(f"{name} invalid value", "true")} AS is_legal
        FROM checked WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in STRING_COLUMNS
)

BIN_BOOK_HISTOGRAMS = f"""{WITH_RESPONSES},
    schemes AS (
        SELECT * FROM bin_book
        WHERE column_name IN {NUMERIC_COLUMNS} AND len(edges) >= 2 AND len(labels) = len(edges) - 1
          AND edges = list_sort(list_distinct(list_filter(edges, lambda edge: NOT isnan(edge))))),
    binned AS (
        SELECT scheme_id, len(list_filter(
                   edges, lambda edge: edge < x OR (edge = x AND right_closed = false))) AS passed,
               CASE WHEN passed = len(edges) THEN 0 ELSE passed END AS bin_no
        FROM schemes JOIN ({cells("checked", NUMERIC_COLUMNS)}) USING (column_name))
    SELECT scheme_id, bin_no::INTEGER AS bin_no, any_value(labels[bin_no]) AS label,
           count(passed) AS row_count
    FROM (SELECT scheme_id, labels, unnest(range(len(edges))) AS bin_no FROM schemes)
    LEFT JOIN binned USING (scheme_id, bin_no)
    GROUP BY scheme_id, bin_no"""

BATCH_DRIFT = f"""{WITH_RESPONSES}, measured AS ({cells("checked", MEASURES, "_batch_id")})
    SELECT _batch_id, column_name, count(*) AS row_count, avg((x IS NULL)::INTEGER) AS null_rate,
           avg(x) AS batch_mean, (avg(x) - mean) / nullif(std, 0) AS mean_shift
    FROM measured
    JOIN (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std FROM measured GROUP BY ALL)
        USING (column_name)
    GROUP BY _batch_id, column_name, mean, std"""

FREQUENT_RESPONDENTS = """
    SELECT person_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM survey_responses WHERE person_id IS NOT NULL
    GROUP BY person_id QUALIFY approx_rows * 1000 > total_rows"""
