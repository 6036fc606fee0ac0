"""DuckDB reference SQL for ``quality``."""

from nightledger.queries.tables_sql import (
    ANSWER_COLUMNS,
    CHECKS,
    RULE_VIOLATIONS,
    WITH_RESPONSES,
    union_all,
)


def failure_counts_sql(table: str, checks: dict[str, str]) -> str:
    """Build SQL that counts failures per check. ``checks`` maps failure reasons to predicates."""
    violation_count = " + ".join(
        f"(({check}) IS NOT TRUE)::INTEGER" for check in checks.values()
    )
    return union_all(
        f"""SELECT '{reason}' AS reason, count(*) FILTER (({check}) IS NOT TRUE) AS failed_rows,
                   count(*) FILTER ({reason.split()[0]} IS NULL) AS null_rows,
                   count(*) FILTER (({check}) IS NOT TRUE AND {violation_count} = 1) AS sole_rows,
                   failed_rows / nullif(count(*), 0) AS failure_rate
            FROM {table}"""
        for reason, check in checks.items()
    )


VALIDATE_RESPONSES = f"""{WITH_RESPONSES}
    SELECT row_seq, person_id, _is_quarantined, _quarantine_reason FROM checked"""

VALIDATION_DEBUG_REPORT = f"""{WITH_RESPONSES}
    SELECT _quarantine_reason AS reason, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM checked) AS share,
           (SELECT count(*) FROM checked WHERE _is_quarantined) AS flagged_rows,
           (SELECT count(*) FROM checked) AS total_rows
    FROM checked GROUP BY reason ORDER BY row_count DESC, reason"""

FLAGGED_SAMPLE = f"""{WITH_RESPONSES}
    SELECT row_seq, person_id, age, bmi, _quarantine_reason AS reason
    FROM checked WHERE _is_quarantined ORDER BY row_seq LIMIT 20"""

RULE_FAILURE_COUNTS = WITH_RESPONSES + failure_counts_sql("checked", CHECKS)

RULE_BOOK_TRIAL = f"""{WITH_RESPONSES}, {RULE_VIOLATIONS}
    SELECT rule_id, rule_set, is_usable,
           CASE WHEN is_usable THEN (SELECT count(*) FROM breaches WHERE rule_id = book.rule_id) END
               AS failed_rows,
           (SELECT count(DISTINCT row_seq) FROM breaches WHERE rule_set = book.rule_set)
               AS set_failed_rows
    FROM book"""

BATCH_QUALITY_REPORT = f"""{WITH_RESPONSES}
    SELECT _batch_id, count(*) AS rows_in, count(*) FILTER (_is_quarantined) AS rows_flagged,
           rows_flagged / rows_in AS flagged_ratio, count(*) FILTER (NOT kept) AS rows_superseded,
           count(*) FILTER (kept AND NOT _is_quarantined) AS rows_valid,
           count(*) FILTER (kept AND _is_quarantined) AS rows_quarantined
    FROM (SELECT *, row_seq IN (SELECT row_seq FROM latest) AS kept FROM checked)
    GROUP BY _batch_id"""

BATCH_CONSISTENCY = """
    SELECT _source_file, count(*) AS row_count, count(DISTINCT _batch_id) AS batch_count,
           min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
           count(DISTINCT (_batch_id, _ingested_at)) = 1 AS is_consistent
    FROM survey_responses GROUP BY _source_file"""

_ANSWERS_MATCH = " AND ".join(
    f"dropped.{name} IS NOT DISTINCT FROM kept.{name}" for name in ANSWER_COLUMNS
)

SUPERSEDED_ROW_AUDIT = f"""{WITH_RESPONSES}
    SELECT dropped.row_seq, dropped.person_id, kept.row_seq AS kept_row_seq,
           {_ANSWERS_MATCH} AS same_answers,
           kept._is_quarantined AND NOT dropped._is_quarantined AS hides_valid
    FROM checked AS dropped
    JOIN latest AS kept ON dropped.person_id IS NOT DISTINCT FROM kept.person_id
    WHERE dropped.row_seq <> kept.row_seq"""
