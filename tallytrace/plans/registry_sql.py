"""DuckDB SQL equivalents of the ``registry`` plans."""

from tallytrace.plans.votes_sql import parse_integer_sql

_INTEGER_COLUMNS = (
    "aa_eleicao",
    "cd_pleito",
    "cd_municipio",
    "nr_zona",
    "nr_secao",
    "nr_urna_esperada",
)

REGISTRY_CTE = f"""
registry AS (SELECT * REPLACE ({", ".join(f"{parse_integer_sql(name)} AS {name}" for name in _INTEGER_COLUMNS)}) FROM registry_rows)
"""


def all_not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


REGISTRY_SECTION_HISTORY = f"""
WITH {REGISTRY_CTE},
issues AS (
    SELECT cd_pleito, cd_municipio, nr_zona, nr_secao, issued_at, max(nr_urna_esperada) AS machine
    FROM registry
    WHERE {all_not_null_sql("cd_pleito", "cd_municipio", "nr_zona", "nr_secao", "nr_urna_esperada")}
    GROUP BY ALL
),
changes AS (
    SELECT * FROM issues
    QUALIFY machine IS DISTINCT FROM
        lag(machine) OVER (PARTITION BY cd_pleito, cd_municipio, nr_zona, nr_secao ORDER BY issued_at)
)
SELECT cd_pleito, cd_municipio, nr_zona, nr_secao, (row_number() OVER by_issue)::INTEGER AS version,
    machine AS nr_urna_esperada, issued_at AS valid_from, lead(issued_at) OVER by_issue AS valid_to
FROM changes
WINDOW by_issue AS (PARTITION BY cd_pleito, cd_municipio, nr_zona, nr_secao ORDER BY issued_at)
"""

REGISTRY_SNAPSHOT_CHANGES = f"""
WITH {REGISTRY_CTE},
entries AS (
    SELECT DISTINCT cd_pleito, sg_uf, issued_at, cd_municipio, nr_zona, nr_urna_esperada
    FROM registry
    WHERE {all_not_null_sql("cd_pleito", "sg_uf", "cd_municipio", "nr_zona", "nr_urna_esperada")}
),
steps AS (
    SELECT *, lag(issued_at) OVER (PARTITION BY cd_pleito, sg_uf ORDER BY issued_at) AS previous_issued_at
    FROM (SELECT DISTINCT cd_pleito, sg_uf, issued_at FROM entries)
    QUALIFY previous_issued_at IS NOT NULL
),
later AS (
    SELECT steps.*, cd_municipio, nr_zona, nr_urna_esperada FROM steps JOIN entries USING (cd_pleito, sg_uf, issued_at)
),
earlier AS (
    SELECT steps.*, cd_municipio, nr_zona, nr_urna_esperada
    FROM steps JOIN entries USING (cd_pleito, sg_uf)
    WHERE entries.issued_at = previous_issued_at
)
SELECT cd_pleito, sg_uf, issued_at, cd_municipio, nr_zona, nr_urna_esperada, change, previous_issued_at
FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
"""

REGISTRY_MACHINE_ROLLUP = f"""
WITH {REGISTRY_CTE}
SELECT depth, cd_pleito, if(depth >= 2, sg_uf, NULL) AS sg_uf, if(depth >= 3, cd_municipio, NULL) AS cd_municipio,
    if(depth >= 4, nr_zona, NULL) AS nr_zona, count(*) AS registry_lines, count(DISTINCT nr_urna_esperada) AS machines
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM registry)
GROUP BY ALL
"""

MACHINES_IN_SEVERAL_ZONES = f"""
WITH {REGISTRY_CTE}
SELECT cd_pleito, issued_at, nr_urna_esperada, count(DISTINCT (cd_municipio, nr_zona)) AS zones,
    count(DISTINCT cd_municipio) AS municipalities
FROM registry
WHERE {all_not_null_sql("cd_pleito", "cd_municipio", "nr_zona", "nr_urna_esperada")}
GROUP BY ALL
HAVING zones >= 2
"""

MUNICIPALITY_NAME_VARIANTS = f"""
WITH {REGISTRY_CTE},
spellings AS (
    SELECT cd_municipio, nm_municipio, count(*) AS registry_lines
    FROM registry
    WHERE {all_not_null_sql("cd_municipio", "nm_municipio")}
    GROUP BY ALL
)
SELECT *, first(nm_municipio) OVER (PARTITION BY cd_municipio ORDER BY registry_lines DESC, nm_municipio) AS usual_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY cd_municipio) >= 2
"""

MACHINE_AUDIT_SAMPLE = f"""
WITH {REGISTRY_CTE},
tickets AS (
    SELECT DISTINCT cd_pleito, cd_municipio, nr_urna_esperada,
        sha256(format('audit:{{}}:{{}}', cd_pleito, nr_urna_esperada)) AS ticket
    FROM registry
    WHERE {all_not_null_sql("cd_pleito", "cd_municipio", "nr_urna_esperada")}
)
SELECT *, (row_number() OVER (PARTITION BY cd_pleito, cd_municipio ORDER BY ticket))::INTEGER AS draw_no,
    count(*) OVER (PARTITION BY cd_pleito, cd_municipio) AS population
FROM tickets
QUALIFY draw_no <= ceil(population / 20)
"""

MACHINE_SWAP_GROUPS = f"""
WITH RECURSIVE {REGISTRY_CTE},
listings AS (
    SELECT DISTINCT [cd_municipio, nr_zona, nr_secao] AS section, nr_urna_esperada AS machine
    FROM registry
    WHERE {all_not_null_sql("cd_municipio", "nr_zona", "nr_secao", "nr_urna_esperada")}
),
reached(machine, origin) AS (
    SELECT machine, machine FROM listings
    UNION
    SELECT there.machine, origin
    FROM reached JOIN listings AS here USING (machine) JOIN listings AS there USING (section)
    WHERE there.machine > origin
),
members AS (SELECT machine, min(origin) AS group_machine FROM reached GROUP BY machine),
sizes AS (
    SELECT group_machine, count(DISTINCT machine) AS machines, count(DISTINCT section) AS sections
    FROM members JOIN listings USING (machine)
    GROUP BY group_machine
)
SELECT machine AS nr_urna_esperada, sizes.* FROM members JOIN sizes USING (group_machine)
"""
