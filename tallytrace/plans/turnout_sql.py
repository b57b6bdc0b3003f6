"""DuckDB SQL equivalents of the ``turnout`` plans."""

from tallytrace.plans.registry_sql import all_not_null_sql
from tallytrace.plans.votes_sql import FILE_CTES, LOG_CTES
from tallytrace.vocabulary import VOTING_PROGRAM

TURN_COMPARISON = f"""
WITH {LOG_CTES},
cast_once AS (
    SELECT DISTINCT turno, municipio, zona, secao, data_hora, codigo_urna, codigo_verificacao
    FROM votes
    WHERE acao = '{VOTING_PROGRAM}' AND turno IN ('1', '2') AND {all_not_null_sql("municipio", "zona", "secao")}
)
SELECT municipio, zona, secao, count(*) FILTER (turno = '1') AS votes_1, count(*) FILTER (turno = '2') AS votes_2,
    votes_2 / nullif(votes_1, 0) AS turnout_ratio
FROM cast_once
GROUP BY municipio, zona, secao
"""

HOURLY_TURNOUT_BY_STATE = f"""
WITH {LOG_CTES}, {FILE_CTES},
hours AS (
    SELECT sg_uf, date_trunc('hour', line_time) AS hour_start, count(*) AS votes
    FROM votes LEFT JOIN file_states USING (file_id)
    WHERE line_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER (PARTITION BY sg_uf, hour_start::DATE ORDER BY hour_start))::BIGINT AS running_votes,
    running_votes / sum(votes) OVER (PARTITION BY sg_uf, hour_start::DATE) AS day_share
FROM hours
"""

LOG_VOTING_HOURS = f"""
WITH {LOG_CTES},
paused AS (
    SELECT *, lag(line_time) OVER (PARTITION BY file_id, line_time::DATE ORDER BY line_time) AS previous_time
    FROM votes
    WHERE line_time IS NOT NULL
)
SELECT file_id, line_time::DATE AS vote_date, count(*) AS votes, min(line_time) AS first_vote_at,
    max(line_time) AS last_vote_at, max(date_diff('second', previous_time, line_time)) AS longest_pause_sec,
    count(*) FILTER (line_time::TIME < TIME '08:00:00' OR line_time::TIME > TIME '17:00:00') AS outside_hours
FROM paused
GROUP BY ALL
"""

POLLING_PLACE_PEAK_LOAD = f"""
WITH {LOG_CTES},
serving AS (
    SELECT turno, municipio, zona, local_votacao, secao, inicio_voto, line_time
    FROM votes
    WHERE duration > 0 AND {all_not_null_sql("turno", "municipio", "zona", "local_votacao", "secao")}
),
moments AS (SELECT DISTINCT turno, municipio, zona, local_votacao, inicio_voto AS moment FROM serving),
loads AS (
    SELECT turno, municipio, zona, local_votacao, moment, list(DISTINCT secao) AS busy
    FROM moments JOIN serving USING (turno, municipio, zona, local_votacao)
    WHERE inicio_voto <= moment AND moment < line_time
    GROUP BY ALL
)
SELECT turno, municipio, zona, local_votacao, len(list_distinct(flatten(list(busy)))) AS sections,
    max(len(busy)) AS peak_sections, first(moment ORDER BY len(busy) DESC, moment) AS peak_at
FROM loads
GROUP BY ALL
"""
