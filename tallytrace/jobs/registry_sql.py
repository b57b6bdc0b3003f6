"""DuckDB SQL equivalents of the ``registry`` jobs."""

from tallytrace.plans.registry_sql import REGISTRY_CTE, all_not_null_sql

EXPORTED_ZONES = f"""
WITH {REGISTRY_CTE}
SELECT DISTINCT aa_eleicao, cd_pleito, nullif(sg_uf, '') AS sg_uf, cd_municipio,
    nullif(nm_municipio, '') AS nm_municipio, nr_zona, nr_urna_esperada
FROM registry
"""

NEWEST_STATE_ISSUES = f"""
WITH {REGISTRY_CTE}
SELECT DISTINCT aa_eleicao, cd_pleito, nullif(sg_uf, '') AS sg_uf, cd_municipio, nm_municipio, nr_zona,
    nr_urna_esperada, issued_at
FROM registry
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY cd_pleito, nullif(registry.sg_uf, ''))
"""

CURRENT_SECTIONS = f"""
WITH {REGISTRY_CTE}
SELECT cd_pleito, cd_municipio, nr_zona, nr_secao, nr_urna_esperada, issued_at,
    min(issued_at) OVER section AS first_issued_at
FROM registry
WHERE {all_not_null_sql("cd_pleito", "cd_municipio", "nr_zona", "nr_secao", "nr_urna_esperada")}
WINDOW section AS (PARTITION BY cd_pleito, cd_municipio, nr_zona, nr_secao)
QUALIFY row_number() OVER (section ORDER BY issued_at DESC, nr_urna_esperada DESC) = 1
"""
