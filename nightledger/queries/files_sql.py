"""DuckDB reference SQL for the queries in ``files``."""

from nightledger.queries.tables_sql import (
    ANSWER_TYPES,
    ANSWER_COLUMNS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    null_if_nan,
)

_INTEGER_COLUMNS = [name for name in NUMERIC_COLUMNS if ANSWER_TYPES[name] == "bigint"]

# Defines the CTEs headers, lines (excluding header and blank lines) and csv_cells.
CSV_CELLS = r"""
    split AS (
        SELECT *,
               regexp_full_match(bare, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS sound,
               list_transform(
                   regexp_extract_all(bare || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"')
                                     ELSE cell END) AS texts
        FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY source_file) AS is_header,
                     CASE WHEN is_header AND line[1] = chr(65279) THEN line[2:]
                          ELSE line END AS bare
              FROM survey_csv_lines WHERE replace(line, ' ', '') <> '')),
    headers AS (SELECT source_file, texts AS names FROM split WHERE is_header),
    lines AS (
        SELECT *, CASE WHEN NOT sound THEN 'broken quoting'
                       WHEN len(texts) > len(names) THEN 'too many cells' END AS problem
        FROM split JOIN headers USING (source_file) WHERE NOT is_header),
    csv_cells AS (
        SELECT line_id, source_file, position, names[position] AS column_name,
               position = list_position(names, column_name) AS is_first, texts[position] AS cell,
               coalesce(cell IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL',
                                 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                                 '1.#QNAN', '-1.#QNAN'), true) AS is_missing,
               CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(trim(cell) AS DOUBLE))
                    THEN try_cast(trim(cell) AS DOUBLE) END AS as_double,
               CASE WHEN regexp_full_match(cell, ' *[+-]?\d+ *')
                    THEN try_cast(trim(cell) AS BIGINT) END AS as_digits,
               CASE WHEN as_double = floor(as_double)
                    THEN try_cast(trim(cell) AS BIGINT) END AS as_bigint,
               CASE WHEN NOT is_missing THEN cell END AS as_string
        FROM (SELECT *, generate_subscripts(names, 1) AS position
              FROM lines WHERE problem IS NULL))"""

_TYPED_CELLS = ", ".join(
    f"max(as_{data_type}) FILTER (is_first AND column_name = '{name}') AS {name}"
    for name, data_type in ANSWER_TYPES.items()
)

# Pivot csv_cells into rows. The ingestion time and batch ID are omitted because they vary by run.
CSV_ROWS = f"""
    SELECT line_id, {_TYPED_CELLS}, source_file AS _source_file
    FROM csv_cells GROUP BY line_id, source_file"""

CSV_REJECT_REPORT = f"""WITH {CSV_CELLS}
    SELECT line_id, source_file, problem, '' AS column_name, line AS raw_text
    FROM lines WHERE problem IS NOT NULL
    UNION ALL
    SELECT line_id, source_file, 'bad number', column_name, cell
    FROM csv_cells
    WHERE is_first AND NOT is_missing AND column_name IN {NUMERIC_COLUMNS}
      AND (as_double IS NULL OR (column_name IN {_INTEGER_COLUMNS} AND as_bigint IS NULL))"""

CSV_SCHEMA_INFERENCE = f"""WITH {CSV_CELLS}
    SELECT source_file, position::INTEGER AS position, name AS column_name,
           name IN {ANSWER_COLUMNS} AS is_survey_column,
           CASE WHEN count(line_id) = 0 OR bool_or(NOT is_missing AND as_double IS NULL)
                     THEN 'string'
                WHEN count(as_digits) = count(line_id) THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           count(*) FILTER (is_missing) AS missing_count
    FROM (SELECT source_file, unnest(names) AS name, generate_subscripts(names, 1) AS position
          FROM headers)
    LEFT JOIN csv_cells USING (source_file, position)
    GROUP BY source_file, position, name"""

_EXPORTED_COLUMNS = ", ".join(
    [
        f"nullif({name}, '') AS {name}"
        for name in (*STRING_COLUMNS, "_source_file", "_batch_id")
    ]
    + [
        f"{null_if_nan(name)} AS {name}"
        for name in NUMERIC_COLUMNS
        if name not in _INTEGER_COLUMNS
    ]
)

CSV_EXPORT_ROUNDTRIP = f"SELECT * REPLACE ({_EXPORTED_COLUMNS}) FROM survey_responses"
