"""DuckDB reference queries for ``acquisition``."""

_IS_VALID = (
    "job IN ('logs', 'registry') AND regexp_full_match(turn_date, '[0-9]_[0-9]{12}')"
)

REQUESTED_ARCHIVES_CTE = f"""
wanted AS (
    SELECT DISTINCT run_id, sg_uf, job, requested_at, turn_date[1] AS turn, turn_date[7:10] AS election_year,
        CASE job
            WHEN 'logs' THEN printf('bu_imgbu_logjez_rdv_vscmr_%s_%st_%s.zip', election_year, turn, sg_uf)
            ELSE printf('CESP_%st_%s_%s.zip', turn, sg_uf, turn_date[3:])
        END AS file_name
    FROM (SELECT *, unnest(states) AS sg_uf FROM run_requests WHERE {_IS_VALID})
    WHERE sg_uf IS NOT NULL
)
"""

DOWNLOAD_MANIFEST = f"""
WITH {REQUESTED_ARCHIVES_CTE}
SELECT run_id, sg_uf, job, turn::INTEGER AS turn, election_year::INTEGER AS election_year, file_name,
    'https://files.example.org/' || job || '/' || file_name AS url, 'in/' || file_name AS local_path
FROM wanted
"""

INVALID_RUN_REQUESTS = f"""
SELECT run_id, job, turn_date, requested_at, if(job IN ('logs', 'registry'), 'bad_turn_date', 'unknown_job') AS reason
FROM run_requests
WHERE ({_IS_VALID}) IS NOT TRUE
"""

PENDING_DOWNLOADS = f"""
WITH {REQUESTED_ARCHIVES_CTE},
landed AS (
    SELECT 'logs' AS job, file_name, landed_at FROM log_archives
    UNION ALL
    SELECT 'registry', file_name, landed_at FROM registry_archives
)
SELECT run_id, file_name, job, min(landed_at) AS landed_later_at
FROM wanted LEFT JOIN landed USING (job, file_name)
GROUP BY run_id, file_name, job
HAVING count(*) FILTER (landed_at <= requested_at) = 0
"""
