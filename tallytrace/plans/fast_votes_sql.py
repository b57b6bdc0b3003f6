"""DuckDB SQL equivalents of the ``fast_votes`` plans."""

from tallytrace.plans.pairs_sql import PAIR_CTES
from tallytrace.plans.registry_sql import REGISTRY_CTE
from tallytrace.plans.votes_sql import FILE_CTES
from tallytrace.sources.tables import LOG_FIELDS

_GAP_CTES = f"""
{PAIR_CTES},
gaps AS (SELECT machine AS codigo_urna, tempo_sec, count(*) AS ocorrencias FROM machine_pairs GROUP BY ALL),
report AS (SELECT * FROM gaps WHERE tempo_sec <= 5 AND ocorrencias >= 10)
"""

FAST_VOTE_REPORT = f"""
WITH {_GAP_CTES}
SELECT * FROM report ORDER BY ocorrencias DESC, codigo_urna NULLS FIRST, tempo_sec
"""

FAST_VOTE_REPORT_WITHOUT_COPIES = f"""
WITH first_copies AS (
    FROM log_lines
    QUALIFY row_number() OVER (PARTITION BY {", ".join(LOG_FIELDS)} ORDER BY file_id, line_no) = 1
)
FROM (WITH log_lines AS (FROM first_copies), {_GAP_CTES} FROM report)
"""

FAST_VOTES_LOCATED = f"""
WITH {_GAP_CTES}, {REGISTRY_CTE},
places AS (
    SELECT * FROM registry
    QUALIFY row_number() OVER (
        PARTITION BY nr_urna_esperada
        ORDER BY issued_at DESC, cd_municipio NULLS LAST, nr_zona NULLS LAST, sg_uf NULLS LAST) = 1
)
SELECT report.*, sg_uf, cd_municipio, nr_zona FROM report LEFT JOIN places ON codigo_urna = nr_urna_esperada
"""

FAST_VOTE_REPORT_PER_FILE = f"""
WITH {PAIR_CTES},
totals AS (SELECT file_id, count(*) AS total FROM file_pairs GROUP BY ALL)
SELECT file_id, tempo_sec, count(*) AS ocorrencias, total AS file_pairs, count(*) / total AS pair_share
FROM file_pairs JOIN totals USING (file_id)
WHERE tempo_sec <= 5
GROUP BY file_id, tempo_sec, total
HAVING count(*) >= 10
"""

FAST_VOTE_THRESHOLD_SWEEP = f"""
WITH {_GAP_CTES},
limits AS (
    SELECT max_gap_sec, unnest([3, 5, 10, 20, 50]) AS min_count FROM (SELECT unnest([1, 2, 3, 5, 10]) AS max_gap_sec)
)
SELECT max_gap_sec, min_count, count(ocorrencias) AS report_rows,
    count(DISTINCT [codigo_urna]) FILTER (ocorrencias IS NOT NULL) AS machines,
    coalesce(sum(ocorrencias), 0)::BIGINT AS pairs
FROM limits LEFT JOIN gaps ON tempo_sec <= max_gap_sec AND ocorrencias >= min_count
GROUP BY ALL
"""

FAST_VOTE_STREAKS = f"""
WITH {PAIR_CTES},
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_id ORDER BY line_time, line_no)
        - row_number() OVER (PARTITION BY file_id, tempo_sec <= 5 ORDER BY line_time, line_no) AS island
    FROM file_pairs
)
SELECT file_id, first(line_no ORDER BY line_time, line_no) AS first_line_no, min(line_time) AS started_at,
    max(end_time) AS ended_at, count(*) AS pairs
FROM islands
WHERE tempo_sec <= 5
GROUP BY file_id, island
HAVING count(*) >= 5
"""

FAST_VOTE_RATE_BY_ZONE = f"""
WITH {PAIR_CTES},
zone_before AS (
    SELECT file_id, line_no, lag(municipio) OVER by_line AS municipio, lag(zona) OVER by_line AS zona
    FROM carried
    WINDOW by_line AS (PARTITION BY file_id ORDER BY line_no)
),
zones AS (
    SELECT municipio, zona, count(*) AS pairs, count(*) FILTER (tempo_sec <= 5) AS fast_pairs
    FROM file_pairs JOIN zone_before USING (file_id, line_no)
    GROUP BY ALL
)
SELECT *, fast_pairs / pairs AS fast_share,
    (rank() OVER (PARTITION BY municipio ORDER BY fast_pairs / pairs DESC))::INTEGER AS zone_rank
FROM zones
"""

FAST_VOTE_RATE_BY_MODEL = f"""
WITH {PAIR_CTES},
model_before AS (
    SELECT file_id, line_no, lag(mod_urna) OVER (PARTITION BY file_id ORDER BY line_no) AS mod_urna FROM carried
)
SELECT mod_urna, count(*) AS pairs, count(*) FILTER (tempo_sec <= 5) AS fast_pairs, fast_pairs / pairs AS fast_share
FROM file_pairs JOIN model_before USING (file_id, line_no)
GROUP BY mod_urna
"""

FAST_VOTES_BEYOND_CHANCE = f"""
WITH {PAIR_CTES}, {FILE_CTES},
logs AS (
    SELECT file_id, count(*) AS pairs, count(*) FILTER (tempo_sec <= 5) AS fast_pairs, fast_pairs / pairs AS fast_share
    FROM file_pairs
    GROUP BY file_id
),
compared AS (
    SELECT *, sum(fast_pairs) OVER state / sum(pairs) OVER state AS state_share
    FROM logs LEFT JOIN file_states USING (file_id)
    WINDOW state AS (PARTITION BY sg_uf)
),
tests AS (
    SELECT *, pairs * CASE
        WHEN fast_share <= state_share THEN 0
        WHEN fast_share = 1 THEN -ln(state_share)
        ELSE fast_share * ln(fast_share / state_share) + (1 - fast_share) * ln((1 - fast_share) / (1 - state_share))
    END AS surprise
    FROM compared
),
passing AS (FROM tests QUALIFY exp(-surprise) <= 0.05 * cume_dist() OVER (ORDER BY surprise DESC))
FROM tests WHERE surprise >= (SELECT min(surprise) FROM passing)
"""

GAP_DISTRIBUTION_BY_STATE = f"""
WITH {PAIR_CTES}, {FILE_CTES}
SELECT DISTINCT sg_uf, tempo_sec, count(*) OVER (PARTITION BY sg_uf, tempo_sec) AS pairs,
    cume_dist() OVER (PARTITION BY sg_uf ORDER BY tempo_sec) AS cumulative_share
FROM file_pairs LEFT JOIN file_states USING (file_id)
"""
