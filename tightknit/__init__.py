"""Neighborhood, triangle and clique analytics for large, skewed graphs, built on Spark DataFrames."""

from tightknit.functions.nodes import NODE, degree_order, distinct_nodes
from tightknit.functions.sql import register_sql_functions
from tightknit.operators.cliques import (
    clique_count,
    clique_counts,
    cliques_in_subgraphs,
    cliques_per_anchor,
    cliques_per_node,
    list_cliques,
)
from tightknit.operators.graph import (
    Graph,
    edges_from_groups,
    node_degrees,
    orient_edges,
    simplify_edges,
)
from tightknit.operators.neighborhoods import (
    close_pairs,
    edge_anchors,
    higher_neighbors,
    neighbor_pairs,
    neighborhood_subgraphs,
    prune_anchors,
    scatter_edges,
)
from tightknit.session import build_session
from tightknit.sources.edge_files import read_edges, write_edges

__all__ = [
    "NODE",
    "Graph",
    "build_session",
    "clique_count",
    "clique_counts",
    "cliques_in_subgraphs",
    "cliques_per_anchor",
    "cliques_per_node",
    "degree_order",
    "distinct_nodes",
    "edges_from_groups",
    "list_cliques",
    "neighbor_pairs",
    "read_edges",
    "register_sql_functions",
    "scatter_edges",
    "simplify_edges",
    "write_edges",
]
