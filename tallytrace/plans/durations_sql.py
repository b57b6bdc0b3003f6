"""DuckDB reference queries for ``durations``."""

from tallytrace.plans.registry_sql import all_not_null_sql
from tallytrace.plans.votes_sql import LOG_CTES
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE, WAITING_MESSAGE

VOTE_DURATION_ROLLUP = f"""
WITH {LOG_CTES}
SELECT depth, turno, if(depth >= 2, municipio, NULL) AS municipio, if(depth >= 3, zona, NULL) AS zona,
    if(depth >= 4, secao, NULL) AS secao, count(*) AS votes, sum(duration)::BIGINT AS total_sec,
    avg(duration) AS mean_sec, max(duration) AS max_sec
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM timed_votes)
GROUP BY ALL
"""

VOTE_DURATION_BY_MODEL = f"""
WITH {LOG_CTES},
models AS (SELECT turno, mod_urna, count(*) AS votes, list_sort(list(duration)) AS sorted FROM timed_votes GROUP BY ALL)
SELECT turno, mod_urna, votes, sorted[(votes * 50 + 99) // 100] AS p50_sec,
    sorted[(votes * 90 + 99) // 100] AS p90_sec, sorted[(votes * 99 + 99) // 100] AS p99_sec
FROM models
"""

SLOWEST_SECTIONS_PER_ZONE = f"""
WITH {LOG_CTES},
sections AS (
    SELECT turno, municipio, zona, secao, count(*) AS votes, median(duration::DOUBLE) AS median_sec
    FROM timed_votes
    WHERE {all_not_null_sql("turno", "municipio", "zona", "secao")}
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *, (row_number() OVER slowest_first)::INTEGER AS "position"
FROM sections
WINDOW slowest_first AS (PARTITION BY turno, municipio, zona ORDER BY median_sec DESC, secao)
QUALIFY "position" <= 3
"""

DURATION_OUTLIER_FILES = f"""
WITH {LOG_CTES},
logs AS (
    SELECT file_id, turno, mod_urna, median(duration::DOUBLE) AS median_sec
    FROM timed_votes
    GROUP BY ALL
    HAVING count(*) >= 10
),
centred AS (SELECT *, median(median_sec) OVER (PARTITION BY turno, mod_urna) AS peer_median_sec FROM logs)
SELECT *, median(abs(median_sec - peer_median_sec)) OVER (PARTITION BY turno, mod_urna) AS peer_spread_sec
FROM centred
QUALIFY peer_spread_sec > 0 AND abs(median_sec - peer_median_sec) > 4 * peer_spread_sec
"""

VOTE_PHASE_TIMES = f"""
WITH {LOG_CTES},
triples AS (
    SELECT mod_urna, list(mensagem) OVER last_three AS messages, list(line_time) OVER last_three AS times
    FROM carried
    WHERE mensagem IN ('{WAITING_MESSAGE}', '{ENABLED_MESSAGE}', '{COUNTED_MESSAGE}')
    WINDOW last_three AS (PARTITION BY file_id ORDER BY line_no ROWS 2 PRECEDING)
)
SELECT mod_urna, count(*) AS votes, avg(date_diff('second', times[1], times[2])) AS mean_desk_sec,
    avg(date_diff('second', times[2], times[3])) AS mean_booth_sec
FROM triples
WHERE messages = ['{WAITING_MESSAGE}', '{ENABLED_MESSAGE}', '{COUNTED_MESSAGE}'] AND times[1] <= times[2] AND times[2] <= times[3]
GROUP BY mod_urna
"""
