"""DuckDB SQL equivalents of the ``log_quality`` plans."""

from tallytrace.plans.votes_sql import LOG_CTES

_TEMPLATE = "regexp_replace(string_split(mensagem, ':')[1], '[0-9]+', '#', 'g')"

CLOCK_SETBACKS = f"""
WITH {LOG_CTES}
SELECT file_id, line_no, lag(line_no) OVER by_line AS previous_line_no, lag(line_time) OVER by_line AS previous_time,
    line_time, date_diff('second', line_time, previous_time) AS back_sec
FROM typed
WHERE line_time IS NOT NULL
WINDOW by_line AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY line_time < previous_time
"""

MESSAGE_CATALOG_BY_MODEL = f"""
WITH {LOG_CTES}
SELECT mod_urna, {_TEMPLATE} AS template, count(*) AS lines, count(DISTINCT file_id) AS files,
    count(*) FILTER (log_level = 'ALERTA') AS alert_lines, count(*) FILTER (log_level = 'ERRO') AS error_lines
FROM carried
GROUP BY ALL
"""

LOG_SEQUENCE_SURPRISE = f"""
WITH kinds AS (SELECT file_id, line_no, {_TEMPLATE} AS template FROM log_lines WHERE mensagem IS NOT NULL),
moves AS (
    SELECT *, lag(template) OVER (PARTITION BY file_id ORDER BY line_no) AS previous
    FROM kinds
    QUALIFY previous IS NOT NULL
),
scored AS (
    SELECT file_id,
        -ln((count(*) OVER (PARTITION BY previous, template) + 1)
            / (count(*) OVER (PARTITION BY previous) + (SELECT count(DISTINCT template) FROM kinds))) AS surprise
    FROM moves
)
SELECT file_id, count(*) AS steps, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY file_id
"""
