"""DuckDB reference queries for ``completeness``."""

from tallytrace.plans.registry_sql import REGISTRY_CTE, all_not_null_sql
from tallytrace.plans.votes_sql import FILE_CTES, LOG_CTES, parse_integer_sql

ZONE_LOG_COVERAGE = f"""
WITH {LOG_CTES}, {REGISTRY_CTE},
listed AS (
    SELECT try_cast(regexp_extract(source_name, '_([0-9])t_', 1) AS INTEGER) AS turn, * FROM registry
    WHERE {all_not_null_sql("turn", "cd_municipio", "nr_zona", "nr_secao")}
),
expected AS (
    SELECT DISTINCT turn, cd_municipio, nr_zona, nr_secao, true AS is_expected FROM listed
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY turn, cd_municipio, nr_zona)
),
logged AS (
    SELECT DISTINCT {parse_integer_sql("turno")} AS turn, {parse_integer_sql("municipio")} AS cd_municipio, {parse_integer_sql("zona")} AS nr_zona,
        {parse_integer_sql("secao")} AS nr_secao, true AS is_logged
    FROM votes
    WHERE {all_not_null_sql("turn", "cd_municipio", "nr_zona", "nr_secao")}
)
SELECT turn, cd_municipio, nr_zona, count(is_expected) AS expected_sections,
    count(*) FILTER (is_expected AND is_logged) AS logged_sections,
    count(*) FILTER (is_expected IS NULL) AS unexpected_sections,
    logged_sections / nullif(expected_sections, 0) AS coverage
FROM expected FULL JOIN logged USING (turn, cd_municipio, nr_zona, nr_secao)
GROUP BY turn, cd_municipio, nr_zona
"""

LOG_DELIVERY_DELAYS = f"""
WITH {LOG_CTES}, {FILE_CTES},
delays AS (
    SELECT folder, floor(trunc(epoch(landed_at) - epoch(max(line_time))) / 3600)::BIGINT AS hours
    FROM votes JOIN file_folders USING (file_id)
    WHERE line_time IS NOT NULL
    GROUP BY file_id, folder, landed_at
),
sorted AS (SELECT folder, count(*) AS logs, list(hours ORDER BY hours) AS hours FROM delays GROUP BY folder)
SELECT folder, logs, hours[(logs + 1) // 2] AS p50_hours, hours[(9 * logs + 9) // 10] AS p90_hours,
    hours[-1] AS max_hours
FROM sorted
"""
