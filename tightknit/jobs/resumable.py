"""Clique counting with checkpointed stages, so an interrupted run can resume without repeating completed work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.nodes import NODE
from tightknit.functions.numbers import total
from tightknit.operators import cliques, neighborhoods
from tightknit.operators.graph import Graph, node_degrees, orient_edges, simplify_edges
from tightknit.plans.folders import list_names, touch
from tightknit.plans.joins import count_metrics, union
from tightknit.plans.staging import measure_table, scratch
from tightknit.sources.outputs import OutputWriter
from tightknit.sources.tables import fingerprint, read_table

# Output schema of each stage, in execution order.
STAGES = {
    "edges": "src bigint, dst bigint",
    "nodes": "id bigint, degree bigint",
    "lists": f"anchor {NODE}, nbrs array<{NODE}>",
    "pairs": f"anchor {NODE}, lo {NODE}, hi {NODE}",
    "closed": f"anchor {NODE}, lo {NODE}, hi {NODE}",
    "cliques": "anchor_id bigint, n_cliques bigint",
}


class StagedCliqueCount:
    """Counts k-cliques by generating neighbour pairs and joining them to the edges, checkpointing every stage.

    The checkpoint directory is keyed by k and a fingerprint of the input, so unrelated runs in the same folder
    cannot reuse it. A stage is complete only once its marker file exists, which is written after its table.
    """

    def __init__(self, rows: DataFrame, k: int, folder: str):
        cliques.validate_sizes(k)
        self.spark = rows.sparkSession
        self.rows = rows.select("src", "dst")
        self.k = k
        self.folder = f"{folder}/k{k}-{fingerprint(self.rows)}"

    def run(self, stop_after: str = "cliques") -> list[str]:
        """Run the pending stages up to and including ``stop_after`` and return their names."""
        if stop_after not in STAGES:
            raise ValueError(
                f"unknown stage {stop_after!r}; the stages are {list(STAGES)}"
            )
        stage_names = list(STAGES)
        completed = list_names(self.spark, f"{self.folder}/finished")
        pending = [
            name
            for name in stage_names[: stage_names.index(stop_after) + 1]
            if name not in completed
        ]
        for name in pending:
            with scratch(self.spark):
                self._compute(name).write.mode("overwrite").parquet(
                    f"{self.folder}/{name}"
                )
            touch(self.spark, f"{self.folder}/finished/{name}")
        return pending

    def read(self, name: str) -> DataFrame:
        """Read the output table of a completed stage."""
        return self.spark.read.schema(STAGES[name]).parquet(f"{self.folder}/{name}")

    def totals(self) -> DataFrame:
        """Return ``(stage, total)`` for a completed run: the clique count for the last stage, row counts otherwise."""
        agg_exprs = {
            name: total("n_cliques") if name == "cliques" else F.count("*")
            for name in STAGES
        }
        return union(
            self.read(name).agg(F.lit(name).alias("stage"), expr.alias("total"))
            for name, expr in agg_exprs.items()
        )

    def _compute(self, name: str) -> DataFrame:
        match name:
            case "edges":
                return simplify_edges(self.rows)
            case "nodes":
                return node_degrees(self.read("edges"))
            case "lists":
                degrees = measure_table(self.read("nodes"), **count_metrics("degree"))
                graph = Graph(measure_table(self.read("edges")), degrees=degrees)
                return neighborhoods.prune_anchors(
                    neighborhoods.higher_neighbors(orient_edges(graph)), self.k
                )
            case "pairs":
                return neighborhoods.neighbor_pairs(self.read("lists"))
            case "closed":
                return neighborhoods.close_pairs(
                    self.read("pairs"), Graph(measure_table(self.read("edges")))
                )
            case _:
                return cliques.cliques_in_subgraphs(self.read("closed"), self.k)


def clique_count_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    pause_after: str = "lists",
) -> DataFrame:
    """Count k-cliques in checkpointed stages and return each stage's total.

    The first run stops after ``pause_after``, and a second resumes from its checkpoints. Given the ``output_dir`` of
    an interrupted job, both runs skip completed stages. Writes ``stages`` and ``totals``.
    """
    writer = OutputWriter(spark, output_dir, "clique_count_resumable")
    edge_log = read_table(spark, data_dir, "edge_log")
    StagedCliqueCount(edge_log, k, writer.path("stages")).run(pause_after)
    resumed_job = StagedCliqueCount(edge_log, k, writer.path("stages"))
    resumed_job.run()
    return writer.write("totals", resumed_job.totals())
