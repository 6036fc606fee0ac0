"""DuckDB reference SQL for ``layers``. Merges are expressed as full rebuilds."""

from nightledger.queries.analyses_sql import GOLD_TABLES
from nightledger.queries.files_sql import CSV_CELLS, CSV_ROWS
from nightledger.queries.tables_sql import (
    ANSWER_COLUMNS,
    DERIVED_NAMES,
    COMMON_COLUMNS,
    RULE_VIOLATIONS,
    WITH_BOTH_DELIVERIES,
    WITH_RESPONSES,
    checked,
    layers,
    union_all,
)

UNSTAMPED_BRONZE = f"WITH {CSV_CELLS} {CSV_ROWS}"

_GOLD_ROW_COUNTS = union_all(
    f"SELECT 'gold', '{name}', count(*) FROM ({query})"
    for name, query in GOLD_TABLES.items()
)

# Row count metrics for a full run. Requires the checked, latest and silver relations.
RUN_COUNTERS = f"""
    SELECT *, 'success' AS status FROM (
        SELECT 'bronze' AS layer, 'rows_in' AS metric, count(*) AS value FROM checked
        UNION ALL SELECT 'bronze', 'rows_out', count(*) FROM checked
        UNION ALL SELECT 'silver', 'rows_in', count(*) FROM checked
        UNION ALL SELECT 'silver', 'rows_valid', count(*) FROM silver
        UNION ALL SELECT 'silver', 'rows_quarantined', count(*) FROM latest WHERE _is_quarantined
        UNION ALL {_GOLD_ROW_COUNTS})"""

ALL_LAYERS_RUN = f"""
    WITH {CSV_CELLS}, bronze AS ({CSV_ROWS}), {layers(checked("bronze"), "line_id DESC")}
    {RUN_COUNTERS}"""

SILVER_BUILD = f"{WITH_RESPONSES} SELECT * FROM silver"

SILVER_QUARANTINE = f"{WITH_RESPONSES} SELECT * FROM latest WHERE _is_quarantined"

_GOLD_CELLS = union_all(
    f"""SELECT '{name}' AS dataset, name_1, name_2, measure, value::DOUBLE AS value
        FROM (SELECT * FROM ({query}) AS published(name_1, name_2))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (name_1, name_2))))"""
    for name, query in GOLD_TABLES.items()
)

GOLD_PUBLISH = f"{WITH_RESPONSES} {_GOLD_CELLS}"

_STORED_TABLES = {
    "bronze": ("FROM survey_responses", 36),
    "silver": ("FROM silver", 40),
    "quarantine": ("FROM latest WHERE _is_quarantined", 42),
    "gold_correlation_matrix": (GOLD_TABLES["gold_correlation_matrix"], 4),
    "gold_lifestyle_impact": (GOLD_TABLES["gold_lifestyle_impact"], 6),
    "gold_risk_profiles": (GOLD_TABLES["gold_risk_profiles"], 5),
}

STORED_TABLE_SHAPES = WITH_RESPONSES + union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {n_cols} AS column_count FROM ({query})"
    for name, (query, n_cols) in _STORED_TABLES.items()
)

SILVER_INCREMENTAL_MERGE = f"""{WITH_BOTH_DELIVERIES}
    SELECT person_id, origin, row_seq, _ingested_at, nap_duration_mins,
           CASE WHEN _is_quarantined THEN 'quarantine' ELSE 'silver' END AS destination,
           _quarantine_reason, {DERIVED_NAMES}
    FROM latest"""

SILVER_SNAPSHOT = f"""{WITH_BOTH_DELIVERIES}
    SELECT * EXCLUDE (origin), (origin = 'survey_updates')::INTEGER AS _delivery FROM silver"""

GOLD_REFRESH_AFTER_MERGE = (
    f"{WITH_BOTH_DELIVERIES} {GOLD_TABLES['gold_lifestyle_impact']}"
)

QUARANTINE_RELEASE = f"""{WITH_RESPONSES}, {RULE_VIOLATIONS}
    SELECT row_seq, person_id, _quarantine_reason AS old_reason,
           count(rule_id)::INTEGER AS broken_rules, count(rule_id) = 0 AS released
    FROM latest LEFT JOIN (SELECT * FROM breaches WHERE rule_set = 'lenient') USING (row_seq)
    WHERE _is_quarantined GROUP BY ALL"""

BATCH_ROLLBACK = f"""{WITH_RESPONSES},
    withdrawn AS (
        SELECT _batch_id FROM checked GROUP BY ALL
        HAVING 2 * count_if(_is_quarantined) * (SELECT count(*) FROM checked)
             > 3 * (SELECT count_if(_is_quarantined) FROM checked) * count(*)),
    remaining AS (
        SELECT * FROM checked ANTI JOIN withdrawn USING (_batch_id)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY person_id ORDER BY _ingested_at DESC, row_seq DESC))
    SELECT latest.person_id, latest.row_seq AS old_row_seq,
           CASE WHEN latest._is_quarantined THEN 'quarantine' ELSE 'silver' END AS old_destination,
           remaining.row_seq AS new_row_seq,
           CASE remaining._is_quarantined WHEN true THEN 'quarantine' WHEN false THEN 'silver'
                ELSE 'removed' END AS new_destination
    FROM latest SEMI JOIN withdrawn USING (_batch_id)
    LEFT JOIN remaining ON latest.person_id IS NOT DISTINCT FROM remaining.person_id"""

_CHANGED_COLUMN_COUNT = " + ".join(
    f"(earlier.{name} IS DISTINCT FROM later.{name})::INTEGER"
    for name in COMMON_COLUMNS
)

SILVER_CHANGE_REPORT = f"""
    SELECT person_id,
           CASE WHEN earlier.row_seq IS NULL THEN 'inserted'
                WHEN later.row_seq IS NULL THEN 'removed' ELSE 'updated' END AS change_type,
           CASE WHEN change_type = 'updated' THEN {_CHANGED_COLUMN_COUNT} END AS changed_count,
           earlier.sleep_disorder_risk AS risk_before, later.sleep_disorder_risk AS risk_after
    FROM ({SILVER_BUILD}) AS earlier
    FULL JOIN ({WITH_BOTH_DELIVERIES} SELECT * FROM silver) AS later USING (person_id)
    WHERE changed_count IS DISTINCT FROM 0"""

SILVER_MONTHLY_BACKFILL = f"""{WITH_RESPONSES},
    dated AS (
        SELECT *, date_trunc('month', make_timestamp(epoch_us(_ingested_at)))::DATE AS loaded_in
        FROM checked),
    snapshots AS (
        SELECT *, 1 = row_number() OVER (
            PARTITION BY month_start, person_id ORDER BY _ingested_at DESC, row_seq DESC) AS kept
        FROM dated JOIN (SELECT DISTINCT loaded_in AS month_start FROM dated)
            ON loaded_in <= month_start)
    SELECT month_start, count(*) AS rows_in,
           count(*) FILTER (kept AND NOT _is_quarantined) AS rows_valid,
           count(*) FILTER (kept AND _is_quarantined) AS rows_quarantined,
           count(*) FILTER (kept AND NOT _is_quarantined AND sleep_disorder_risk = 'Severe')
               AS severe_rows
    FROM snapshots GROUP BY month_start"""

DEDUP_KEEP_LAST = f"""{WITH_RESPONSES}
    SELECT * EXCLUDE (_is_quarantined, _quarantine_reason, {DERIVED_NAMES}) FROM latest"""

ENRICH_RESPONSES = f"{WITH_RESPONSES} SELECT row_seq, {DERIVED_NAMES} FROM checked"

UNION_FORM_VERSIONS = f"""{WITH_BOTH_DELIVERIES}
    SELECT origin, row_seq, {", ".join(ANSWER_COLUMNS)}, wearable_model,
           _ingested_at, _source_file, _batch_id
    FROM checked"""
