"""DuckDB SQL equivalents of the ``log_tables`` jobs."""

from tallytrace.plans.votes_sql import parse_integer_sql, parse_log_time_sql
from tallytrace.sources.tables import LOG_FIELDS

_FIELD_LIST = ", ".join(LOG_FIELDS)

STAGED_TABLES = rf"""
staged_texts AS (
    SELECT path, regexp_split_to_array(
        array_to_string([chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(content), '..')], ''),
        '\r?\n') AS raw_lines
    FROM staged_files
    WHERE ends_with(path, '.dat')
),
staged_lines AS (
    SELECT path, line_no::INTEGER AS line_no, raw_line, string_split(raw_line, chr(9)) AS fields,
        {parse_log_time_sql("fields[1]")} AS data_hora, nullif(fields[2], '') AS log_level, {parse_integer_sql("fields[3]")} AS codigo_urna,
        nullif(fields[4], '') AS acao, nullif(fields[5], '') AS mensagem, nullif(fields[6], '') AS codigo_verificacao
    FROM (SELECT path, unnest(raw_lines) AS raw_line, generate_subscripts(raw_lines, 1) AS line_no FROM staged_texts)
    WHERE raw_line <> ''
)
"""

QUARANTINED_LINES = f"""
WITH {STAGED_TABLES}
SELECT path, line_no,
    CASE WHEN len(fields) <> 6 THEN 'field_count' WHEN data_hora IS NULL THEN 'bad_time'
         WHEN codigo_urna IS NULL THEN 'bad_machine' WHEN mensagem IS NULL THEN 'no_message' END AS reason,
    raw_line
FROM staged_lines
WHERE reason IS NOT NULL
"""

MERGED_LINES = f"""
SELECT file_id, line_no, {_FIELD_LIST}, count(*) OVER same_line AS copies
FROM log_lines JOIN log_files USING (file_id)
WINDOW same_line AS (PARTITION BY {_FIELD_LIST})
QUALIFY row_number() OVER (same_line ORDER BY landed_at, file_id, line_no) = 1
"""
