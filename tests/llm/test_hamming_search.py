"""Tests for Hamming nearest-neighbor search against brute-force pairwise distances."""

from math import nan
from random import Random

import numpy as np
import pytest

from tallytrace.llm import catalog, multi_index
from tallytrace.llm.hamming_search import find_nearest_codes, sign_code
from tallytrace.llm.hamming_search_sql import HAMMING_NEIGHBOURS
from tallytrace.llm.multi_index import MultiIndex
from tallytrace.sources.tables import table_path
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.made_up import create_dataframe, with_conflicting_columns

QUERIES = "query_id long, code binary"
CORPUS = "vec_id long, code binary"


def brute_force_nearest_neighbors(
    queries: list[tuple], corpus: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        hits = [
            (
                (int.from_bytes(query) ^ int.from_bytes(code)).bit_count(),
                vec_id is not None,
                vec_id,
            )
            for vec_id, code in corpus
            if query and code and len(query) == len(code)
        ]
        rows += [
            (query_id, rank, hit[2], hit[0])
            for rank, hit in enumerate(sorted(hits)[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(
    "rows, width, reach",
    [(1, 1, 8), (7, 2, 16), (900, 3, 24), (3000, 8, 64), (500, 17, 55)],
)
def test_index_search_matches_linear_scan(monkeypatch, rows, width, reach):
    monkeypatch.setattr(multi_index, "_ROUND_SIZE", 5000)
    codes, queries = np.split(
        np.random.default_rng(rows).integers(256, size=(rows + 40, width), dtype="u1"),
        [rows],
    )
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    expected = [
        (query, row, distances[query, row])
        for query in range(len(queries))
        for row in np.argsort(distances[query], kind="stable")[:10]
        if distances[query, row] <= reach
    ]
    assert list(zip(*MultiIndex(codes).search(queries, 10, reach))) == expected


def test_search_stops_once_radius_covers_kth_distance(monkeypatch):
    original_probe = multi_index._SegmentTable.probe
    radii = []

    def probe_spy(table, keys, radius):
        radii.extend([radius] * len(keys))
        return original_probe(table, keys, radius)

    monkeypatch.setattr(multi_index._SegmentTable, "probe", probe_spy)
    codes = np.random.default_rng(0).integers(256, size=(5000, 8), dtype="u1")
    *_, distances = MultiIndex(codes).search(
        codes[:1] ^ np.uint8([3, 0, 0, 0, 0, 0, 0, 0]), k=1, reach=64
    )
    assert distances.tolist() == [2] and radii == [0, 0, 0]


def test_sharded_search_handles_ties_skew_and_distant_queries(spark):
    rng = Random(1)
    codes = [rng.randbytes(2) + bytes(4) for _ in range(600)] + [bytes(6)] * 300
    corpus = [
        *zip(rng.sample(range(-99, 999), len(codes)), codes),
        (None, bytes(6)),
        (2000, None),
        (2001, b""),
    ]
    corpus += [(2002, b"a"), (2002, b"a"), (2003, b"b"), (2004, bytes(400))]
    queries = [
        *corpus[::40],
        *corpus[-7:],
        (3000, b"\xff" * 6),
        (3001, b"no such length"),
    ]
    input_dfs = (
        with_conflicting_columns(create_dataframe(spark, *table))
        for table in [(queries, QUERIES), (corpus, CORPUS)]
    )
    assert_rows_equal(
        find_nearest_codes(*input_dfs, k=5, shard_rows=200, block_queries=8),
        brute_force_nearest_neighbors(queries, corpus, 5),
    )


@pytest.mark.parametrize("queries, corpus", [([], [(1, b"a")]), ([(1, b"a")], [])])
def test_empty_queries_or_corpus_returns_no_rows(spark, queries, corpus):
    assert find_nearest_codes(
        create_dataframe(spark, queries, QUERIES),
        create_dataframe(spark, corpus, CORPUS),
    ).isEmpty()


def test_sign_code_binarizes_embeddings(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, nan, 2.0], [1.0] * 9]
    df = create_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    ).coalesce(1)
    assert_rows_equal(
        df.select("vec_id", sign_code("embedding")),
        enumerate([None, None, b"\x84", b"\xff\x80"]),
    )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
            "embeddings"
        )
        assert_rows_equal(
            catalog.hamming_neighbours(spark, sample_dir),
            connection.sql(HAMMING_NEIGHBOURS).fetchall(),
        )
