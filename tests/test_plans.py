"""Tests that query plans have the structure required to scale."""

import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import graphs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import max_task_row_share
from tightknit import clique_counts, neighbor_pairs, scatter_edges
from tightknit.jobs import edges
from tightknit.plans.folders import get_checkpoint_dir
from tightknit.plans.joins import NO_SKEW, lookup, repeated_lookup
from tightknit.plans.ranking import number_rows, top_per_group
from tightknit.plans.staging import (
    release_staged_tables,
    scratch,
    stage,
    write_measured,
)
from tightknit.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_staging_dirs(spark):
    return set(Path(get_checkpoint_dir(spark)).glob("stage-*"))


def test_scatter_edges_avoids_shuffle_and_neighbor_pairs_shuffles_only_long_lists(
    spark, sample_dir
):
    assert "Exchange" not in get_executed_plan(
        scatter_edges(read_table(spark, sample_dir, "pair_anchors"))
    )
    short_plan, long_plan = get_executed_plan(
        neighbor_pairs(read_table(spark, sample_dir, "neighbor_lists"))
    ).split("FileScan")[:2]
    assert "Exchange" not in short_plan and "> 256" in long_plan.split("Exchange")[1]


def test_edge_log_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_executed_plan(edges.simplify_edges(spark, sample_dir))
    assert (
        "ReadSchema: struct<src:bigint,dst:bigint>" in plan
        and "PushedFilters: [IsNotNull(src)" in plan
    )


def test_clique_counts_runs_in_jvm_and_intersects_once_per_step(either):
    plan = get_executed_plan(
        clique_counts(graphs.create_graph(either, graphs.mixed_graph()), [5])
    )
    assert plan.count("array_intersect") == 3
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large, how):
    df = large.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN 5 ELSE id END AS key", "id AS payload"
    )
    lookup_table = stage(
        large.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    )
    joined_df = lookup(df, lookup_table, ["key"], how)
    assert "salt" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_table.df, ["key"], how))


def test_lookup_spreads_skewed_key_across_tasks_even_for_duplicate_rows(large):
    skewed_df = large.range(0, 600_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 1, id) AS key"
    )
    lookup_table = stage(large.range(600_000).selectExpr("id AS key", "-id AS value"))
    assert max_task_row_share(skewed_df.join(lookup_table.df, "key")) > 0.33
    assert max_task_row_share(lookup(skewed_df, lookup_table, ["key"])) < 0.22


def test_repeated_lookup_shuffles_only_lookup_table(large):
    lookup_table = stage(large.range(1000).selectExpr("id", "-id AS value"))
    with repeated_lookup(
        large.range(50_000).selectExpr("id % 1000 AS id"), lookup_table, ["id"], NO_SKEW
    ) as lookup_fn:
        joined_df = lookup_fn(lookup_table)
        assert joined_df.count() == 50_000
        assert (
            "Exchange" not in get_executed_plan(joined_df).split("InMemoryTableScan")[0]
        )


def test_dense_neighborhood_search_is_repartitioned(spark):
    graph = graphs.create_graph(spark, graphs.complete(range(140)))
    assert get_executed_plan(clique_counts(graph, [5])).count("REPARTITION_BY_NUM") == 3
    assert collect_rows(clique_counts(graph, [4])) == [(4, math.comb(140, 4))]


def test_broadcasts_only_tables_within_size_limit(spark):
    df = spark.range(10)
    small_table = stage(
        spark.range(100).withColumn("list", F.array_repeat(F.col("id"), 10))
    )
    wide_table = stage(
        spark.range(100).withColumn("list", F.array_repeat(F.col("id"), 100_000))
    )
    assert "BroadcastHashJoin" in get_executed_plan(lookup(df, small_table, ["id"]))
    assert "Broadcast" not in get_executed_plan(lookup(df, wide_table, ["id"]))


def test_rows_are_numbered_across_partitions(spark):
    df = (
        spark.range(200_000)
        .selectExpr("id", "int(id >= 150000) AS degree")
        .repartition(5)
    )
    assert collect_rows(
        number_rows(df, ["degree", "id"], "number").selectExpr("count_if(id = number)")
    ) == [(200_000,)]


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS team", "id"), ["team"], ["id"], 3
    )
    assert re.search(
        "Exchange.*WindowGroupLimit.*Partial", get_executed_plan(top_df), re.DOTALL
    )


def test_cleanup_removes_only_tables_staged_in_current_scope(spark, tmp_path):
    outer_table = stage(spark.range(3))
    external_table = write_measured(spark.range(3), f"{tmp_path}/given")
    dirs_before = list_staging_dirs(spark)
    with pytest.raises(RuntimeError), scratch(spark):
        stage(spark.range(3))
        release_staged_tables(outer_table, external_table)
        raise RuntimeError
    assert (
        list_staging_dirs(spark) == dirs_before
        and outer_table.df.count() == external_table.df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
