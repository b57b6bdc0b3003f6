"""DuckDB SQL equivalents of the ``models`` plans."""

from tallytrace.plans.pairs_sql import PAIR_CTES
from tallytrace.plans.registry_sql import all_not_null_sql
from tallytrace.plans.votes_sql import LOG_CTES

_SWEEPS = ",".join(f"""
models_{iteration} AS (
    SELECT model, count(*) AS votes, median(duration - effect_sec) AS effect_sec
    FROM cells JOIN zones_{iteration - 1} USING (place)
    GROUP BY model
),
zones_{iteration} AS (
    SELECT place, count(*) AS votes, median(duration - effect_sec) AS effect_sec
    FROM cells JOIN models_{iteration} USING (model)
    GROUP BY place
)""" for iteration in range(1, 6))

MODEL_AND_ZONE_EFFECTS = f"""
WITH {LOG_CTES},
cells AS (
    SELECT mod_urna AS model, municipio || ':' || zona AS place, duration
    FROM timed_votes
    WHERE {all_not_null_sql("mod_urna", "municipio", "zona")}
),
zones_0 AS (SELECT DISTINCT place, 0::DOUBLE AS effect_sec FROM cells),{_SWEEPS}
SELECT 'model' AS kind, model AS name, votes, effect_sec FROM models_5
UNION ALL
SELECT 'zone', * FROM zones_5
"""

TIMING_PROFILES = f"""
WITH {PAIR_CTES}
SELECT file_id, count(*) FILTER (tempo_sec <= 5) / count(*) AS share_5,
    count(*) FILTER (tempo_sec BETWEEN 6 AND 15) / count(*) AS share_15,
    count(*) FILTER (tempo_sec BETWEEN 16 AND 30) / count(*) AS share_30,
    count(*) FILTER (tempo_sec BETWEEN 31 AND 60) / count(*) AS share_60,
    count(*) FILTER (tempo_sec > 60) / count(*) AS share_more
FROM file_pairs
GROUP BY file_id
HAVING count(*) >= 10
"""
