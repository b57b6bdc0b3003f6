"""Tests for connected components, with edges in a single task or distributed across many."""

from random import Random

import pytest

from tallytrace.llm.classes import find_connected_components
from tests.comparing import assert_rows_equal
from tests.llm.made_up import create_dataframe


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_finds_chain_star_and_cycle_components(spark, configure, links_per_task):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    chain = Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, node) for node in range(200, 299))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, 500), (None, 501)]
    expected = [
        (node, min_id)
        for min_id, end in [(0, 100), (200, 300), (-3, 0)]
        for node in range(min_id, end)
    ]
    assert_rows_equal(
        find_connected_components(
            create_dataframe(spark, edges, "left long, right long"), links_per_task
        ),
        expected,
    )
