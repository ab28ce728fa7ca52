"""Link suggestions and neighbourhood similarity stay exact and efficient on graphs with hubs."""

import itertools
import random

import pytest

from tests.support import brute_force, graphs
from tests.support.compare import assert_same_rows
from tests.support.graphs import create_graph
from tightknit import Graph
from tightknit.operators.similarity import similar_neighborhoods

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("min_common, min_jaccard", [(1, 0.2), (2, 1.0), (4, 0.4)])
def test_similar_neighborhoods_match_brute_force(spark, min_common, min_jaccard):
    rows = graphs.make_dirty_rows(
        graphs.mixed_graph(seed=2) + graphs.bipartite([-901, -902], range(2000, 2100))
    )
    nbrs = brute_force.neighbors(rows)
    scores = [
        (a, b, len(nbrs[a] & nbrs[b]), len(nbrs[a] & nbrs[b]) / len(nbrs[a] | nbrs[b]))
        for a, b in itertools.combinations(sorted(nbrs), 2)
    ]
    actual = similar_neighborhoods(create_graph(spark, rows), min_common, min_jaccard)
    assert_same_rows(
        actual,
        [row for row in scores if row[2] >= min_common and row[3] >= min_jaccard],
    )
