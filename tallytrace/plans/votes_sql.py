"""DuckDB SQL equivalents of the ``votes`` plans, and the CTEs shared with other queries."""

from tallytrace.vocabulary import (
    COUNTED_MESSAGE,
    FOLDER_PATTERN,
    HEADER_PREFIXES,
    WAITING_MESSAGE,
)

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\pZ"
HEADER_LIST = ", ".join(HEADER_PREFIXES)


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INTEGER) END"


def parse_log_time_sql(expr: str) -> str:
    pattern = "[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND substr({expr}, 7, 4) <> '0000'"
        f" THEN try_strptime({expr}, '%d/%m/%Y %H:%M:%S') END"
    )


_FORWARD_FILLED_HEADERS = ", ".join(
    f"""last_value(
        CASE WHEN starts_with(mensagem, '{prefix}')
             THEN regexp_replace(split_part(mensagem, ':', 2), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') END
        IGNORE NULLS) OVER so_far AS {name}"""
    for name, prefix in HEADER_PREFIXES.items()
)

LOG_CTES = f"""
typed AS (
    SELECT *, {parse_log_time_sql("data_hora")} AS line_time, {parse_integer_sql("codigo_urna")} AS machine FROM log_lines
),
carried AS (
    SELECT *, {_FORWARD_FILLED_HEADERS},
        (last_value(CASE WHEN mensagem = '{WAITING_MESSAGE}' THEN [line_time] END IGNORE NULLS) OVER so_far)[1] AS inicio_voto
    FROM typed
    WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING)
),
votes AS (
    SELECT *, date_diff('second', inicio_voto, line_time) AS duration FROM carried WHERE mensagem = '{COUNTED_MESSAGE}'
),
timed_votes AS (SELECT * FROM votes WHERE duration >= 0)
"""

FILE_CTES = f"""
file_folders AS (SELECT *, nullif(regexp_extract(archive_name, '{FOLDER_PATTERN}'), '') AS folder FROM log_files),
file_states AS (SELECT file_id, right(folder, 2) AS sg_uf FROM file_folders)
"""

HEADER_CARRY_FORWARD = (
    f"WITH {LOG_CTES} SELECT file_id, line_no, {HEADER_LIST} FROM carried"
)

VOTE_DURATIONS = f"""
WITH {LOG_CTES}
SELECT file_id, line_no, {HEADER_LIST}, inicio_voto, line_time AS fim_voto, duration AS total_sec,
    (duration % 86400 + 86400) % 86400 AS tempo_seg
FROM votes
"""
