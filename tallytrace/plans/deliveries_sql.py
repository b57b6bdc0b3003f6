"""DuckDB reference queries for ``deliveries``."""

from tallytrace.plans.votes_sql import FILE_CTES
from tallytrace.sources.tables import LOG_FIELDS
from tallytrace.vocabulary import COUNTED_MESSAGE

FOLDER_FILE_COUNTS = f"""
WITH {FILE_CTES}
SELECT folder, folder[1:4]::INTEGER AS election_year, folder[6]::INTEGER AS turn, right(folder, 2) AS sg_uf,
    count(*) AS files, count(DISTINCT member_name) AS member_names,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM file_folders
GROUP BY ALL
"""

UNPACK_FOLDER_COLLISIONS = """
SELECT string_split(string_split(member_name, '/')[-1], '.')[1] AS base_name, count(*) AS files,
    count(DISTINCT archive_name) AS archives, last(file_id ORDER BY landed_at, file_id) AS last_file_id
FROM log_files
GROUP BY ALL
HAVING count(*) >= 2
"""

FILES_WITHOUT_VOTES = f"""
SELECT file_id, archive_name, member_name, (SELECT count(*) FROM log_lines WHERE file_id = delivered.file_id) AS lines
FROM log_files AS delivered
WHERE file_id NOT IN (SELECT file_id FROM log_lines WHERE mensagem = '{COUNTED_MESSAGE}')
"""

REDELIVERED_LOGS = f"""
WITH texts AS (
    SELECT file_id, list([{", ".join(LOG_FIELDS)}] ORDER BY line_no) AS body, count(*) AS lines
    FROM log_lines
    GROUP BY file_id
)
SELECT covered.file_id, cover.file_id AS kept_file_id,
    CASE WHEN cover.lines = covered.lines THEN 'same' ELSE 'beginning' END AS relation, covered.lines
FROM texts AS covered JOIN texts AS cover ON cover.body[1] IS NOT DISTINCT FROM covered.body[1]
WHERE cover.body[1:covered.lines] IS NOT DISTINCT FROM covered.body
    AND (cover.lines > covered.lines OR cover.file_id < covered.file_id)
QUALIFY row_number() OVER (PARTITION BY covered.file_id ORDER BY cover.lines DESC, cover.file_id) = 1
"""
