"""Brute-force DuckDB reference query for the Hamming nearest neighbour search."""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id,
        array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN 1 ELSE 0 END FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT query.vec_id AS query_id, other.vec_id, bit_count(xor(query.code, other.code))::BIGINT AS distance
    FROM codes AS query JOIN codes AS other ON length(query.code) = length(other.code)
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
    vec_id, distance
FROM distances QUALIFY rank <= 10
"""
