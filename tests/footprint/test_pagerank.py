import re

import pytest

from reelstar.operators import graph
from reelstar.session import stage
from tests.support import final_plan


@pytest.fixture
def edges(spark):
    return stage(
        spark.range(3000).selectExpr("id % 1000 AS member", "id % 1001 AS group")
    )


def test_edges_are_shuffled_once_per_side(edges):
    plan = final_plan(graph.pagerank(edges, steps=4, damping=0.85))
    assert len(re.findall(r"\+- Exchange hashpartitioning.*\n.*Filter", plan)) == 2


def test_no_extra_shuffle_when_degree_is_within_edges_per_core(edges):
    plan = final_plan(graph.pagerank(edges, steps=2, damping=0.85, hub_degree=2))
    assert "greatest" not in plan
