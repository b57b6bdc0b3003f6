"""DuckDB SQL equivalents of the ``pairs`` plans."""

from tallytrace.plans.votes_sql import LOG_CTES
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE, VOTING_PROGRAM

PAIR_CTES = f"""
{LOG_CTES},
ballot_events AS (
    SELECT *, contains(mensagem, '{ENABLED_MESSAGE}') AS is_start, contains(mensagem, '{COUNTED_MESSAGE}') AS is_end
    FROM typed
    WHERE acao = '{VOTING_PROGRAM}' AND line_time >= TIMESTAMP '2024-10-27' AND (is_start OR is_end)
),
machine_pairs AS (
    SELECT *, lead(line_time) OVER in_time AS end_time, date_diff('second', line_time, end_time) AS tempo_sec
    FROM ballot_events
    WINDOW in_time AS (PARTITION BY machine ORDER BY line_time, file_id, line_no)
    QUALIFY is_start AND lead(is_end) OVER in_time
),
file_pairs AS (
    SELECT *, lead(line_time) OVER in_time AS end_time, date_diff('second', line_time, end_time) AS tempo_sec,
        lead(line_no) OVER in_time AS end_line_no
    FROM ballot_events
    WINDOW in_time AS (PARTITION BY file_id ORDER BY line_time, line_no)
    QUALIFY is_start AND lead(is_end) OVER in_time
)
"""

ENABLE_VOTE_PAIRS = f"""
WITH {PAIR_CTES}
SELECT file_id, line_no, machine AS codigo_urna, line_time AS data_hora, end_time AS data_hora_fim, tempo_sec
FROM machine_pairs
"""

UNPAIRED_VOTE_EVENTS = f"""
WITH {PAIR_CTES},
in_a_pair AS (SELECT file_id, unnest([line_no, end_line_no]) AS line_no FROM file_pairs)
SELECT file_id, line_no, CASE WHEN is_start THEN 'no_vote' ELSE 'not_enabled' END AS kind, line_time AS event_time
FROM ballot_events ANTI JOIN in_a_pair USING (file_id, line_no)
"""
