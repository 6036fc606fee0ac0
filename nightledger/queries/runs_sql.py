"""DuckDB reference SQL for ``runs``, using plain window functions partitioned by site."""

from nightledger.queries.tables_sql import null_if_nan

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


# Shared CTEs: lines, records, attributed, segmented and logged_runs.
WITH_LOGS = rf"""WITH
    lines AS (SELECT *, string_split(line, ' | ') AS parts FROM run_logs),
    records AS (
        SELECT line_id, site_id, len(f)::INTEGER AS layout, f[1] AS ts,
               CASE WHEN strftime(try_cast(ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ts
                    THEN try_cast(ts || '+00' AS TIMESTAMPTZ) END AS logged_at,
               lower(f[2]) AS level,
               nullif(CASE WHEN layout = 5 THEN regexp_extract(f[5], '\[run_id=([0-9a-f]+)\]', 1)
                           ELSE f[3] END, '') AS run_id,
               CASE WHEN layout = 7 THEN lower(f[4])
                    WHEN layout = 5 AND f[5] ILIKE '[bronze]%' THEN 'bronze'
                    WHEN layout = 5 AND f[5] ILIKE '[silver]%' THEN 'silver'
                    WHEN layout = 5 AND f[5] ILIKE '[gold]%' THEN 'gold'
                    ELSE 'general' END AS layer,
               f[-3] AS module, f[-2] AS func, f[-1] AS msg
        FROM (SELECT *, list_transform(
                  CASE WHEN len(parts) <= 7 THEN parts
                       ELSE list_append(parts[:6], array_to_string(parts[7:], ' | ')) END,
                  lambda part: {_strip_whitespace("part")}) AS f
              FROM lines WHERE len(parts) >= 5)),
    attributed AS (
        SELECT * EXCLUDE (run_id), run_id IS NOT NULL AS has_own_id,
               coalesce(last_value(run_id IGNORE NULLS) OVER (
                   PARTITION BY site_id ORDER BY line_id), 'no-id') AS run_id,
               CASE WHEN msg ILIKE '%pipeline complete%' THEN 'success'
                    WHEN msg ILIKE '%pipeline failed%' THEN 'failed'
                    WHEN msg ILIKE '%[dry-run]%' THEN 'dry_run' END AS announced
        FROM records),
    segmented AS (
        SELECT *, (sum(starts) OVER (PARTITION BY site_id, run_id ORDER BY line_id))::BIGINT
                  AS segment_no
        FROM (SELECT *, (layer IS DISTINCT FROM lag(layer) OVER (
                  PARTITION BY site_id, run_id ORDER BY line_id))::INTEGER AS starts
              FROM attributed)),
    logged_runs AS (
        SELECT site_id, run_id, rank() OVER (PARTITION BY site_id ORDER BY min(line_id)) AS run_no,
               arg_min(ts, line_id) AS first_ts, arg_max(ts, line_id) AS last_ts,
               arg_max(layer, line_id) AS current_layer, max(segment_no) AS segment_count,
               count(*) AS line_count,
               count(*) FILTER (level IN ('error', 'critical')) AS error_count,
               coalesce(arg_max(announced, line_id), 'running') AS status
        FROM segmented GROUP BY site_id, run_id)"""


def _cast_json(expr: str, json_types: list[str], sql_type: str) -> str:
    text_expr = f"({expr}) ->> '$'"
    return f"CASE WHEN json_type({expr}) IN {json_types} THEN try_cast({text_expr} AS {sql_type}) END"


def _json_string(expr: str) -> str:
    return _cast_json(expr, ["VARCHAR"], "VARCHAR")


def _json_integer(expr: str) -> str:
    return _cast_json(expr, ["BIGINT", "UBIGINT"], "BIGINT")


_STORED_ENTRIES = rf"""
    SELECT site_id, position::INTEGER AS position, {_json_string("entry -> 'run_id'")} AS run_id,
           CASE WHEN regexp_matches(entry ->> 'timestamp', ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
                THEN try_cast(entry ->> 'timestamp' AS TIMESTAMPTZ) END AS started_at,
           {_json_string("entry -> 'source_file'")} AS source_file,
           {_json_string("entry -> 'status'")} AS status,
           {_cast_json("entry -> 'elapsed_seconds'", ["BIGINT", "UBIGINT", "DOUBLE"], "DOUBLE")}
               AS elapsed_seconds,
           {_json_integer("entry -> '$.layers.silver.rows_valid'")} AS rows_valid, entry
    FROM (SELECT site_id, unnest(items) AS entry, generate_subscripts(items, 1) AS position
          FROM (SELECT site_id, try_cast(content AS JSON) AS document,
                       CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]'
                            ELSE [document] END AS items
                FROM run_summary_files))
    WHERE json_type(entry) = 'OBJECT'"""

LATEST_WRITES = f"""
    SELECT * REPLACE ({null_if_nan("elapsed_seconds")} AS elapsed_seconds),
           min(write_id) OVER (PARTITION BY site_id, run_id) AS first_write
    FROM run_summary_writes
    QUALIFY row_number() OVER (PARTITION BY site_id, run_id ORDER BY write_id DESC) = 1"""


def _latest_per_short_id(entries_sql: str) -> str:
    return f"""
        SELECT * FROM (SELECT * REPLACE (left(run_id, 8) AS run_id) FROM ({entries_sql}))
        WHERE run_id <> '' QUALIFY position = max(position) OVER (PARTITION BY site_id, run_id)"""


LOG_PARSE = f"{WITH_LOGS} SELECT * FROM records"

LOG_RUN_ATTRIBUTION = (
    f"{WITH_LOGS} SELECT line_id, site_id, run_id, has_own_id FROM attributed"
)

LOG_DASHBOARD = f"""{WITH_LOGS}
    SELECT site_id, run_id, run_no, first_ts, last_ts, line_count, error_count, logged_runs.status,
           entries.status AS summary_status, source_file, elapsed_seconds
    FROM logged_runs
    LEFT JOIN ({_latest_per_short_id(_STORED_ENTRIES)}) AS entries USING (site_id, run_id)"""

LOG_LAYER_SEGMENTS = f"""{WITH_LOGS}
    SELECT site_id, run_id, segment_no, layer, min(line_id) AS first_line_id,
           max(line_id) AS last_line_id, count(*) AS line_count
    FROM segmented GROUP BY ALL"""

LOG_LEVEL_COUNTS = f"""{WITH_LOGS}
    SELECT site_id, count(layout) AS total_count,
           count(*) FILTER (level = 'debug') AS debug_count,
           count(*) FILTER (level = 'info') AS info_count,
           count(*) FILTER (level = 'warning') AS warning_count,
           count(*) FILTER (level IN ('error', 'critical')) AS error_count,
           count(*) - count(layout) AS unparsed_count, count(DISTINCT run_id) AS run_count
    FROM lines LEFT JOIN attributed USING (site_id, line_id) GROUP BY site_id"""

LOG_SEARCH = f"""{WITH_LOGS}
    SELECT line_id, site_id, run_id, ts, layer, msg
    FROM attributed WHERE level = 'warning' AND contains(lower(msg), 'timed out (')"""

LOG_FAILURE_CAUSES = f"""{WITH_LOGS},
    failures AS (
        SELECT line_id, site_id, run_id,
               lag(nullif(layer, 'general') IGNORE NULLS) OVER (
                   PARTITION BY site_id, run_id ORDER BY line_id) AS failed_layer
        FROM attributed QUALIFY level = 'error' AND msg ILIKE '%pipeline failed%'),
    traces AS (
        SELECT line_id AS trace_id, {_strip_whitespace("line")} AS text,
               max(line_id) FILTER (len(parts) >= 5) OVER (
                   PARTITION BY site_id ORDER BY line_id) AS record_id
        FROM lines QUALIFY len(parts) < 5 AND text <> '')
    SELECT line_id, site_id, run_id, failed_layer, count(trace_id) AS trace_lines,
           arg_max(text, trace_id) AS cause, string_split(cause, ':')[1] AS error_type
    FROM failures LEFT JOIN traces ON record_id = line_id
    GROUP BY line_id, site_id, run_id, failed_layer"""

LOG_LAYER_DURATIONS = f"""{WITH_LOGS}
    SELECT site_id, layer, count(*) AS run_count, avg(seconds) AS mean_seconds,
           median(seconds) AS median_seconds, max(seconds)::BIGINT AS max_seconds
    FROM (SELECT site_id, layer, epoch(max(logged_at)) - epoch(min(logged_at)) AS seconds
          FROM attributed
          WHERE layer IN ('bronze', 'silver', 'gold') AND logged_at IS NOT NULL
            AND run_id NOT IN ('--------', 'no-id')
          GROUP BY site_id, run_id, layer)
    GROUP BY site_id, layer"""

SUMMARY_ENTRIES = f"SELECT * EXCLUDE (entry) FROM ({_STORED_ENTRIES})"

SUMMARY_FLATTEN = f"""
    SELECT site_id, run_id, layer, metric,
           CASE WHEN layer = 'gold' THEN replace(regexp_replace(metric, 'gold_', ''), '_', ' ')
                ELSE metric END AS label,
           {_json_integer("counters[metric]")} AS value
    FROM (SELECT *, try_cast(layers[layer] AS MAP(VARCHAR, JSON)) AS counters,
                 unnest(json_keys(layers[layer])) AS metric
          FROM (SELECT *, try_cast(entry -> 'layers' AS MAP(VARCHAR, JSON)) AS layers,
                       unnest(json_keys(entry -> 'layers')) AS layer
                FROM ({_latest_per_short_id(_STORED_ENTRIES)})))"""

RUN_SUMMARY_UPSERT = f"""
    WITH stored AS ({SUMMARY_ENTRIES}),
    written AS (
        SELECT site_id, run_id, source_file, status, elapsed_seconds, first_write,
               layers.silver.rows_valid AS rows_valid, 'written' AS origin,
               (SELECT min(position) FROM stored
                WHERE site_id = writes.site_id AND run_id = writes.run_id) AS position
        FROM ({LATEST_WRITES}) AS writes)
    SELECT site_id,
           row_number() OVER (
               PARTITION BY site_id ORDER BY position NULLS LAST, first_write)::INTEGER AS position,
           run_id, source_file, status, elapsed_seconds, rows_valid, origin
    FROM (SELECT *, 'stored' AS origin FROM stored ANTI JOIN written USING (site_id, position)
          UNION ALL BY NAME SELECT * FROM written)"""

RUN_STATUS_RECONCILIATION = f"""{WITH_LOGS}
    SELECT site_id, run_id, logged.status AS log_status, entries.status AS summary_status,
           CASE WHEN position IS NULL THEN 'no_summary'
                WHEN log_status IS NULL THEN 'no_log'
                WHEN summary_status IN (log_status, replace(log_status, 'running', 'started'))
                     THEN 'agree'
                ELSE 'differ' END AS verdict
    FROM (SELECT * FROM logged_runs WHERE run_id NOT IN ('--------', 'no-id')) AS logged
    FULL JOIN ({_latest_per_short_id(RUN_SUMMARY_UPSERT)}) AS entries USING (site_id, run_id)"""

RUN_DAILY_HEALTH = f"""
    SELECT make_timestamp(epoch_us(started_at))::DATE AS run_day, count(*) AS run_count,
           count(*) FILTER (status = 'success') AS success_count,
           count(*) FILTER (status = 'failed') AS failed_count,
           count(*) FILTER (status = 'dry_run') AS dry_run_count,
           run_count - success_count - failed_count - dry_run_count AS unfinished_count,
           median(elapsed_seconds) FILTER (status = 'success') AS median_seconds,
           sum(layers.silver.rows_quarantined) FILTER (layers.silver.rows_in IS NOT NULL) / nullif(
               sum(layers.silver.rows_in) FILTER (layers.silver.rows_quarantined IS NOT NULL), 0)
               AS quarantine_rate
    FROM ({LATEST_WRITES}) GROUP BY run_day"""
