"""DuckDB SQL equivalent of the ``evidence`` plan."""

from tallytrace.plans.pairs_sql import PAIR_CTES
from tallytrace.sources.tables import LOG_FIELDS

FAST_VOTE_EVIDENCE = f"""
WITH {PAIR_CTES},
fast_pairs AS (
    SELECT file_id AS start_file_id, line_no AS start_line_no, machine,
        lead(file_id) OVER in_time AS end_file_id, lead(line_no) OVER in_time AS end_line_no,
        date_diff('second', line_time, lead(line_time) OVER in_time) AS tempo_sec
    FROM ballot_events
    WINDOW in_time AS (PARTITION BY machine ORDER BY line_time, file_id, line_no)
    QUALIFY is_start AND lead(is_end) OVER in_time AND tempo_sec <= 5
),
reported AS (FROM fast_pairs QUALIFY count(*) OVER (PARTITION BY machine, tempo_sec) >= 10),
cited AS (
    SELECT *, start_file_id AS file_id, start_line_no AS line_no, 'start' AS role FROM reported
    UNION ALL
    SELECT *, end_file_id, end_line_no, 'end' FROM reported
    UNION ALL
    SELECT reported.*, file_id, line_no, 'between'
    FROM reported JOIN log_lines ON file_id = start_file_id AND file_id = end_file_id
    WHERE line_no > least(start_line_no, end_line_no) AND line_no < greatest(start_line_no, end_line_no)
)
SELECT start_file_id, start_line_no, file_id, line_no, role, machine, tempo_sec, archive_name, member_name,
    {", ".join(LOG_FIELDS)}
FROM cited JOIN log_lines USING (file_id, line_no) LEFT JOIN log_files USING (file_id)
"""
