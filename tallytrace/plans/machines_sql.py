"""DuckDB SQL equivalents of the ``machines`` plans."""

from tallytrace.plans.registry_sql import REGISTRY_CTE, all_not_null_sql
from tallytrace.plans.votes_sql import LOG_CTES, parse_integer_sql
from tallytrace.vocabulary import COUNTED_MESSAGE

_SECTION_VOTES_CTES = f"""
{LOG_CTES},
coded AS (
    SELECT file_id, line_no, line_time, machine AS codigo_urna, {parse_integer_sql("votes.municipio")} AS municipio,
        {parse_integer_sql("votes.zona")} AS zona, {parse_integer_sql("votes.secao")} AS secao, {parse_integer_sql("votes.turno")} AS turno
    FROM votes
),
section_votes AS (SELECT * FROM coded WHERE {all_not_null_sql("codigo_urna", "municipio", "zona", "secao")})
"""

SHARED_MACHINE_CODES = f"""
WITH {_SECTION_VOTES_CTES}
SELECT codigo_urna, count(DISTINCT (municipio, zona, secao)) AS sections, count(DISTINCT municipio) AS municipalities,
    count(DISTINCT file_id) AS files, count(*) AS votes
FROM section_votes
GROUP BY codigo_urna
HAVING sections >= 2
"""

MACHINE_HANDOVERS = f"""
WITH {_SECTION_VOTES_CTES},
placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY turno, municipio, zona, secao ORDER BY line_time, codigo_urna)
        - dense_rank() OVER (PARTITION BY turno, municipio, zona, secao, codigo_urna ORDER BY line_time) AS island
    FROM section_votes
    WHERE {all_not_null_sql("turno", "line_time")}
),
stints AS (
    SELECT turno, municipio, zona, secao, codigo_urna, island, count(*) AS votes,
        min(line_time) AS first_vote_at, max(line_time) AS last_vote_at
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (island, last_vote_at), lag(codigo_urna) OVER in_turn AS previous_machine,
    date_diff('second', lag(last_vote_at) OVER in_turn, first_vote_at) AS pause_sec,
    CASE WHEN lead(codigo_urna) OVER in_turn = lag(codigo_urna) OVER in_turn
        THEN date_diff('second', lag(last_vote_at) OVER in_turn, lead(first_vote_at) OVER in_turn)
    END AS previous_away_sec
FROM stints
WINDOW in_turn AS (PARTITION BY turno, municipio, zona, secao ORDER BY first_vote_at, codigo_urna)
QUALIFY previous_machine IS NOT NULL
"""

MACHINE_RECONCILIATION = f"""
WITH {LOG_CTES}, {REGISTRY_CTE},
sightings AS (
    SELECT machine, file_id, mensagem FROM typed
    UNION ALL BY NAME
    SELECT nr_urna_esperada AS machine, issued_at FROM registry
)
SELECT machine AS codigo_urna,
    CASE WHEN count(issued_at) = 0 THEN 'log_only' WHEN count(file_id) = 0 THEN 'registry_only' ELSE 'both' END
        AS status,
    count(DISTINCT file_id) AS files, count(*) FILTER (mensagem = '{COUNTED_MESSAGE}') AS votes,
    count(DISTINCT issued_at) AS issues
FROM sightings
WHERE machine IS NOT NULL
GROUP BY machine
"""

SECTION_MACHINE_MISMATCH = f"""
WITH {_SECTION_VOTES_CTES}, {REGISTRY_CTE},
expected AS (
    SELECT section_votes.*, nr_urna_esperada AS expected_machine
    FROM section_votes LEFT JOIN registry
        ON cd_municipio = municipio AND nr_zona = zona AND nr_secao = secao
        AND nr_urna_esperada IS NOT NULL AND issued_at <= line_time
    WHERE line_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY issued_at DESC, nr_urna_esperada DESC) = 1
)
SELECT file_id, municipio, zona, secao, codigo_urna, expected_machine, count(*) AS votes
FROM expected
WHERE expected_machine IS DISTINCT FROM codigo_urna
GROUP BY ALL
"""

HEAVY_MACHINE_CODES = """
SELECT codigo_urna, count(*) AS estimated_lines, (SELECT count(codigo_urna) FROM log_lines) AS total_lines
FROM log_lines
WHERE codigo_urna IS NOT NULL
GROUP BY codigo_urna
HAVING count(*) >= (SELECT count(codigo_urna) FROM log_lines) * 0.0015::DOUBLE
"""

EXACT_DISTINCT_MACHINES = f"""
WITH {LOG_CTES}
SELECT line_time::DATE AS log_date, hour(line_time) AS log_hour, count(*) AS lines, count(DISTINCT machine) AS machines
FROM typed
WHERE {all_not_null_sql("line_time", "machine")}
GROUP BY ROLLUP (log_date, log_hour)
HAVING count(*) > 0
"""
