"""DuckDB batch queries that reproduce the final results of ``streams``."""

from nightledger.queries.analyses_sql import GOLD_RISK_PROFILES
from nightledger.queries.files_sql import CSV_CELLS, CSV_ROWS
from nightledger.queries.runs_sql import LATEST_WRITES, WITH_LOGS
from nightledger.queries.tables_sql import DERIVED_NAMES, WITH_RESPONSES

STREAM_BRONZE_INGEST = f"""WITH {CSV_CELLS}
    SELECT source_file, count(_source_file) AS rows_written, count(problem) AS rows_rejected,
           count(DISTINCT person_id) AS person_count, least(rows_written, 1) AS batch_count
    FROM lines LEFT JOIN ({CSV_ROWS}) USING (line_id) GROUP BY source_file"""

STREAM_VALIDATE_ROUTE = f"""{WITH_RESPONSES}
    SELECT make_timestamp(epoch_us(_ingested_at))::DATE AS ingest_day,
           count(*) FILTER (NOT _is_quarantined) AS accepted_rows,
           count(*) FILTER (_is_quarantined) AS flagged_rows,
           flagged_rows / count(*) AS flagged_ratio
    FROM checked GROUP BY ingest_day"""

STREAM_SILVER_UPSERT = f"""{WITH_RESPONSES}
    SELECT person_id, row_seq, _ingested_at, sleep_disorder_risk, {DERIVED_NAMES} FROM silver"""

STREAM_RISK_PROFILES = GOLD_RISK_PROFILES

LOG_FOLLOW_STREAM = f"""{WITH_LOGS}
    SELECT site_id, run_id, line_count, last_ts, current_layer, segment_count, status
    FROM logged_runs"""

STREAM_LOG_LEVEL_COUNTS = f"""{WITH_LOGS}
    SELECT CASE WHEN level IN ('error', 'critical') THEN 'error'
                WHEN level IN ('debug', 'info', 'warning') THEN level ELSE 'other' END AS level,
           layer, count(*) AS line_count, max(logged_at) AS last_logged_at
    FROM records GROUP BY 1, 2"""

STREAM_LOG_ALERTS = f"""{WITH_LOGS}
    SELECT line_id, site_id, ts, run_id, msg
    FROM records WHERE level = 'error' AND contains(lower(msg), 'failed')"""

STREAM_SUMMARY_UPSERT = f"""
    SELECT site_id, run_id, write_id, started_at, status, elapsed_seconds,
           layers.silver.rows_quarantined AS rows_quarantined,
           list_sum(list_transform(layers.gold, lambda item: item.row_count))::BIGINT AS gold_rows
    FROM ({LATEST_WRITES})"""
