"""DuckDB SQL queries for ``fast_votes``."""

from tallytrace.plans.pairs_sql import PAIR_CTES

FAST_VOTE_DAILY_REPORTS = f"""
WITH {PAIR_CTES},
daily_pairs AS (
    SELECT landed_at::DATE AS run_date, machine,
        date_diff('second', line_time, lead(line_time) OVER in_time) AS tempo_sec
    FROM ballot_events JOIN log_files USING (file_id)
    WINDOW in_time AS (PARTITION BY landed_at::DATE, machine ORDER BY line_time, file_id, line_no)
    QUALIFY is_start AND lead(is_end) OVER in_time
)
SELECT run_date, machine AS codigo_urna, tempo_sec, count(*) AS ocorrencias
FROM daily_pairs
WHERE tempo_sec <= 5
GROUP BY ALL
HAVING count(*) >= 10
"""
