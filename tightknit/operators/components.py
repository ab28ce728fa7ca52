"""Connected components by iterative graph contraction."""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tightknit.operators.kernels import contract_chunks
from tightknit.plans.joins import (
    ROWS_PER_PARTITION,
    attach,
    find_hot_keys,
    lookup,
    stage_counts,
)
from tightknit.plans.staging import SizedFrame, stage
from tightknit.settings import TASK_ROWS

# Avoid over-partitioning the remaining links, since only links in the same task can be contracted together.
_LINKS_PER_PARTITION = 50_000

# Edges in different scopes never merge, so larger chunks would use more memory and barely reduce the link count.
_SCOPED_CHUNK_ROWS = 250_000


def label_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, root)`` for each endpoint of the edges ``(src, dst)``; ``root`` represents its component.

    In each pass, every task contracts its local edges, like a map-side combine, and labels each local component
    (``piece``) with its lowest-hash node. One shuffle then groups the local components that share a node, and the
    links between them become the next pass's edges. Even a hub contributes only one row per chunk to that shuffle.
    Since representatives are chosen by hash, the number of passes grows with the logarithm of a component's size,
    not with its diameter.
    """
    max_rows = TASK_ROWS.get(edges.sparkSession)
    contract = functools.partial(
        contract_chunks,
        max_rows=min(max_rows, _SCOPED_CHUNK_ROWS) if scope else max_rows,
    )
    schema = edges.selectExpr(
        *scope, "src AS id", "src AS piece", "bigint(src) AS rank"
    ).schema
    min_hash_label = F.min_by("piece", "rank").over(Window.partitionBy(*scope, "id"))
    is_link = F.col("piece") != F.col("root")
    roots_by_pass: list[SizedFrame] = []
    # Sort so that a retried task produces the same chunks. Later passes read staged files, whose order is fixed.
    edges = edges.select(*scope, "src", "dst").sortWithinPartitions(
        *scope, "src", "dst"
    )
    while True:
        local_labels = (
            edges.mapInArrow(contract, schema).repartition(*scope, "id").distinct()
        )
        merged = stage(
            local_labels.withColumn("root", min_hash_label).drop("rank"),
            n_links=F.count_if(is_link),
        )
        roots_by_pass.append(merged.where(~is_link).select(*scope, "id", "root"))
        if not merged.metrics["n_links"]:
            break
        links = merged.df.where(is_link).selectExpr(
            *scope, "piece AS src", "root AS dst"
        )
        # Even when few links remain, the staged table may be large and need enough tasks to scan it.
        n_tasks = max(
            merged.metrics["n_links"] / _LINKS_PER_PARTITION,
            merged.n_rows / ROWS_PER_PARTITION,
        )
        edges = links.coalesce(math.ceil(n_tasks))

    # Resolve roots in reverse pass order, so that each table is joined once and the largest is joined last.
    resolved = roots_by_pass.pop()
    for roots in reversed(roots_by_pass):
        joined = attach(roots.df, resolved, ["root"], "left", scope)
        resolved = roots.bounding(
            joined.selectExpr(*scope, "id", "coalesce(root_root, root) AS root")
        )
    return resolved.df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id, n_nodes)``, labelling components by minimum node id. Duplicate edges are allowed."""
    labels = stage(label_components(edges)).df
    components = stage_counts(
        labels.groupBy("root").agg(
            F.min("id").alias("component_id"), F.count("*").alias("n_nodes")
        ),
        "n_nodes",
    )
    hot_roots = find_hot_keys(components.select("root", "n_nodes"), "n_nodes")
    return lookup(labels, components, ["root"], hot=hot_roots).select(
        "id", "component_id", "n_nodes"
    )
