"""Jobs that count, list and search for cliques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.arrays import id_columns, format_sorted_ids
from tightknit.functions.numbers import n_pairs, totals
from tightknit.jobs.inputs import load_contact_graph, load_copurchases
from tightknit.operators import changes, cliques, cores, pivoting, temporal
from tightknit.operators.graph import Graph
from tightknit.operators.near_cliques import near_cliques
from tightknit.plans.joins import NO_SKEW, lookup, union
from tightknit.plans.ranking import top_per_group
from tightknit.plans.staging import stage, tidy
from tightknit.sources import edge_files
from tightknit.sources.outputs import OutputWriter
from tightknit.sources.tables import read_table, table_path


@tidy
def count_cliques(
    spark: SparkSession,
    input_path: str,
    k: tuple[int, ...] = (3, 4, 5),
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Compute exact clique counts for each size in ``k`` from any edge table. Writes ``counts``."""
    sizes = cliques.validate_sizes(k)
    graph = Graph.from_rows(edge_files.read_edges(spark, input_path, file_format))
    return OutputWriter(spark, output_dir, "clique_count").write(
        "counts", cliques.clique_counts(graph, sizes)
    )


@tidy
def count_cliques_in_folders(
    spark: SparkSession,
    input_dir: str,
    k: tuple[int, ...] = (3, 4, 5),
    output_dir: str | None = None,
) -> DataFrame:
    """Count cliques in edge-list text files with one subdirectory per graph, processing all graphs together.

    Writes ``counts``. Malformed lines (anything but an edge, comment or blank line) are written to ``quarantine``.
    """
    writer = OutputWriter(spark, output_dir, "count_cliques_in_folders")
    sizes = cliques.validate_sizes(k)
    name_cols = {
        "graph_name": edge_files.decode_folder_name("folder"),
        "file_name": edge_files.decode_folder_name("file_name"),
    }
    lines = edge_files.read_graph_folders(spark, input_dir).withColumns(name_cols)
    return writer.write("counts", _count_cliques_per_graph(lines, sizes, writer))


def clique_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: tuple[int, ...] = (3, 4, 5),
) -> DataFrame:
    """Compute exact clique counts for each size in ``k`` from the contact log. Writes ``counts``."""
    return count_cliques(spark, table_path(data_dir, "edge_log"), k, output_dir)


def triangle_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count only the triangles in the contact log."""
    return clique_count(spark, data_dir, output_dir, (3,)).drop("k")


def four_clique_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count only the 4-cliques in the contact log, which allows early pruning of short adjacency lists."""
    return clique_count(spark, data_dir, output_dir, (4,)).drop("k")


def five_clique_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count only the 5-cliques in the contact log, which allows early pruning of short adjacency lists."""
    return clique_count(spark, data_dir, output_dir, (5,)).drop("k")


@tidy
def clique_count_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: tuple[int, ...] = (3, 4, 5),
) -> DataFrame:
    """Export ``edge_lines`` as text files under ``files``, then read them back and count cliques per graph."""
    writer = OutputWriter(spark, output_dir, "clique_count_from_files")
    sizes = cliques.validate_sizes(k)
    lines = read_table(spark, data_dir, "edge_lines")
    edge_files.write_graph_folders(lines, writer.path("files"), "overwrite")
    exported = edge_files.read_graph_folders(spark, writer.path("files"))
    exported = exported.select(
        "folder", F.substring_index("file_name", "/", 1).alias("subfolder"), "line"
    )
    lines_with_names = lookup(
        exported,
        stage(edge_files.build_export_name_mapping(lines)),
        ["folder", "subfolder"],
    )
    return writer.write(
        "counts", _count_cliques_per_graph(lines_with_names, sizes, writer)
    )


@tidy
def copurchase_clique_count(
    spark: SparkSession, data_dir: str, k: tuple[int, ...] = (3, 4, 5)
) -> DataFrame:
    """Count k-cliques in the co-purchase graph: sets of parts in which every pair was bought together."""
    return cliques.clique_counts(
        Graph(load_copurchases(spark, data_dir).drop("n_groups")), k
    )


@tidy
def clique_count_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: tuple[int, ...] = (3, 4),
    totals_path: str | None = None,
) -> DataFrame:
    """Write baseline clique totals, then update them incrementally from the edge change feed.

    The update searches only for cliques that contain a changed edge. ``totals_path`` points to a ``(k, n_cliques)``
    table for the contact log, such as the output of ``clique_count``. A full count runs only if it is omitted.
    Writes ``totals`` and ``update``.
    """
    writer = OutputWriter(spark, output_dir, "clique_count_update")
    graph = load_contact_graph(spark, data_dir)
    counts = (
        _read_stored_totals(spark, totals_path, k)
        if totals_path
        else cliques.clique_counts(graph, k)
    )
    baseline = writer.write("totals", counts)
    latest_changes = stage(
        changes.get_latest_changes(read_table(spark, data_dir, "edge_changes"))
    )
    delta = stage(
        changes.effective_changes(
            changes.initial_states(graph.edges.df), latest_changes
        )
    )
    update = writer.write(
        "update",
        union(
            [
                baseline.withColumnRenamed("n_cliques", "n_before"),
                changes.clique_changes(graph.edges.df, delta, k),
            ]
        )
        .groupBy("k")
        .agg(*totals(("n_before", "n_lost", "n_gained")))
        .withColumn("n_after", F.expr("n_before - n_lost + n_gained")),
    )
    writer.write("totals", update.selectExpr("k", "n_after AS n_cliques"))
    return update


@tidy
def cliques_per_anchor(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Count k-cliques per anchor, where a clique's anchor is its first node in degree order."""
    return cliques.cliques_per_anchor(load_contact_graph(spark, data_dir), k)


@tidy
def node_clique_counts(
    spark: SparkSession, data_dir: str, k: tuple[int, ...] = (3, 4, 5)
) -> DataFrame:
    """Count the cliques that contain each node, by clique size."""
    return cliques.cliques_per_node(load_contact_graph(spark, data_dir), k).drop(
        "degree"
    )


@tidy
def top_clique_nodes(
    spark: SparkSession, data_dir: str, k: int = 4, count: int = 10
) -> DataFrame:
    """Return the top ``count`` accounts in each district, ranked by k-clique count."""
    counts = cliques.cliques_per_node(load_contact_graph(spark, data_dir), [k])
    nonzero_counts = stage(
        counts.selectExpr("id", f"n_cliques_{k} AS n_cliques").where("n_cliques > 0")
    )
    node_districts = (
        read_table(spark, data_dir, "graph_nodes")
        .selectExpr("node_id AS id", "district")
        .dropna()
    )
    counts_with_district = lookup(node_districts, nonzero_counts, ["id"], hot=NO_SKEW)
    ranked = top_per_group(
        counts_with_district, ["district"], [F.desc("n_cliques"), "id"], count
    )
    return ranked.select("district", "place", "id", "n_cliques")


@tidy
def clique_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """List every k-clique once, with its ids in ascending order. Writes ``cliques``."""
    k_cliques = cliques.list_cliques(load_contact_graph(spark, data_dir), k).select(
        F.sort_array("members").alias("members")
    )
    return OutputWriter(spark, output_dir, "clique_listing").write(
        "cliques", k_cliques.select(*id_columns("members", k))
    )


@tidy
def clique_size_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cliques by size, up to the maximum clique size."""
    return pivoting.count_cliques_by_size(load_contact_graph(spark, data_dir))


@tidy
def maximal_cliques(spark: SparkSession, data_dir: str, min_size: int = 3) -> DataFrame:
    """List the maximal cliques (those not contained in a larger clique)."""
    return _with_member_ids(
        pivoting.find_maximal_cliques(load_contact_graph(spark, data_dir), min_size)
    )


@tidy
def maximum_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all cliques of maximum size."""
    return _with_member_ids(
        pivoting.find_maximum_cliques(load_contact_graph(spark, data_dir))
    )


@tidy
def near_clique_search(
    spark: SparkSession, data_dir: str, min_size: int = 8, max_missing: int = 3
) -> DataFrame:
    """Find large near-cliques with at most ``max_missing`` missing edges, and list those edges as ``src:dst``."""
    groups = near_cliques(load_contact_graph(spark, data_dir), min_size, max_missing)
    return _with_member_ids(groups).select(
        "member_ids",
        "n_members",
        F.size("missing").alias("n_missing"),
        (1 - F.size("missing") / n_pairs("n_members")).alias("density"),
        F.expr(
            "array_join(transform(missing, edge -> concat_ws(':', edge.src, edge.dst)), ',') AS missing_edges"
        ),
    )


@tidy
def clique_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly new and cumulative counts of edges, triangles and 4-cliques."""
    return temporal.clique_growth(
        temporal.build_temporal_graph(
            read_table(spark, data_dir, "edge_log"), "seen_at"
        )
    )


@tidy
def prune_for_cliques(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Prune edges whose triangle support is too low for them to be in a k-clique. Writes ``edges``."""
    pruned = cores.prune_for_cliques(load_contact_graph(spark, data_dir), k)
    return OutputWriter(spark, output_dir, "prune_for_cliques").write("edges", pruned)


def _read_stored_totals(
    spark: SparkSession, path: str, k: tuple[int, ...]
) -> DataFrame:
    sizes = cliques.validate_sizes(k)
    stored_totals = (
        spark.read.schema("k int, n_cliques bigint").parquet(str(path)).dropna()
    )
    requested_totals = stage(stored_totals.where(F.col("k").isin(sizes)))
    if requested_totals.n_rows != len(sizes) or requested_totals.df.select(
        "k"
    ).distinct().count() != len(sizes):
        raise ValueError(
            f"{path} does not hold exactly one total for each of the sizes {sizes}"
        )
    return requested_totals.df


def _count_cliques_per_graph(
    lines: DataFrame, sizes: list[int], writer: OutputWriter
) -> DataFrame:
    """Return ``(graph_name, k, n_nodes, n_edges, n_cliques)``, quarantining malformed lines with their file name."""
    lines = edge_files.stage_edge_lines(lines.select("graph_name", "file_name", "line"))
    graph = Graph.from_rows(
        writer.quarantine(lines, edge_files.line_rejection_reason()),
        scope=["graph_name"],
    )
    # Include every graph name so that graphs without edges still get zero counts.
    nodes_by_graph = union([graph.degrees.df, lines.select("graph_name")]).groupBy(
        "graph_name"
    )
    graph_stats = nodes_by_graph.agg(
        F.count("id").alias("n_nodes"), F.expr("sum(degree) div 2 AS n_edges")
    )
    return (
        union(
            [
                graph_stats.withColumn("k", F.explode(F.lit(sizes))),
                cliques.clique_counts(graph, sizes),
            ]
        )
        .groupBy("graph_name", "k")
        .agg(*totals(("n_nodes", "n_edges", "n_cliques")))
    )


def _with_member_ids(groups: DataFrame) -> DataFrame:
    member_cols = {
        "member_ids": format_sorted_ids("members"),
        "n_members": F.size("members"),
    }
    return groups.withColumns(member_cols).drop("members")
