"""Incremental jobs apply each batch exactly once, whatever the batch boundaries and wherever they are stopped."""

import random
import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import graphs, tables
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tightknit.jobs import edges, edges_sql, streams, streams_sql
from tightknit.settings import BUCKET_ROWS
from tightknit.sources.batch_store import BatchStore, Table, merge_by_sum
from tightknit.sources.tables import read_table
from tightknit.streaming.edges import ChangingEdges, EdgeHistory, NodeDegrees
from tightknit.streaming.feed import replay_feed
from tightknit.streaming.lists import AnchorSubgraphs, PairCounts
from tightknit.streaming.triangles import (
    NewTriangles,
    TriangleCounts,
    TriangleEstimate,
    WeeklyTriangles,
)

pytestmark = pytest.mark.concurrent

# Each job with the column by which its feed arrives, and its final result.
JOBS = {
    PairCounts: ("list_id", streams_sql.PAIR_COUNTS),
    AnchorSubgraphs: ("record_id", streams_sql.ANCHOR_DELIVERIES),
    EdgeHistory: ("loaded_at", edges_sql.EDGE_LOG_UPSERT),
    NodeDegrees: ("loaded_at", streams_sql.DEGREES_WITH_ARRIVALS),
    ChangingEdges: ("change_id", edges_sql.EDGE_CHANGES_MERGE),
    NewTriangles: ("loaded_at", streams_sql.TRIANGLE_CLOSINGS),
    WeeklyTriangles: ("loaded_at", streams_sql.WEEKLY_TRIANGLES),
    TriangleCounts: ("change_id", streams_sql.TRIANGLES_AFTER_CHANGES),
}


def open_job(kind, spark, folder, data_dir):
    job = kind(spark, folder)
    if isinstance(job, ChangingEdges):
        job.initialize(read_table(spark, data_dir, "edge_log"))
    return job


@pytest.mark.parametrize("kind", JOBS)
def test_a_stream_resumes_after_failing_in_mid_batch(
    spark, awkward_dir, tmp_path, kind
):
    results = []

    class FailsInSecondBatch(kind):
        def apply(self, batch, write):
            results.append(collect_rows(self.result()))
            super().apply(batch, write)
            if len(results) == 2:
                raise RuntimeError("stopped on purpose")

    order, statement = JOBS[kind]
    history = read_table(spark, awkward_dir, kind.feed)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replay_feed(
            open_job(FailsInSecondBatch, spark, tmp_path, awkward_dir),
            history,
            order,
            2,
        )

    restarted = open_job(kind, spark, tmp_path, awkward_dir)
    assert results[1]
    assert_same_rows(restarted.result(), results[1])
    assert_same_rows(
        replay_feed(restarted, history, order, 2), run_sql(statement, awkward_dir)[1]
    )


@pytest.mark.parametrize(
    "kind", [NodeDegrees, NewTriangles, WeeklyTriangles, TriangleCounts]
)
def test_small_batches_after_a_large_one(spark, awkward_dir, tmp_path, kind):
    rows = sorted(set(tables.read_rows(awkward_dir, kind.feed)), key=repr)
    random.Random(3).shuffle(rows)
    if kind is NewTriangles:
        rows = tables.logged({frozenset(row[:2]): row[:2] for row in rows}.values())
    if kind is NodeDegrees:
        rows += [(900, 901, None, tables.hour(-500))]
    inputs = {"edge_log": tables.read_rows(awkward_dir, "edge_log"), kind.feed: rows}
    data = tables.write_tables(tmp_path / "data", **inputs)

    job = open_job(kind, spark, tmp_path / "job", data)
    for batch_id, batch in [
        (0, rows[:-6]),
        (1, rows[-6:-3]),
        (1, rows[-6:-3]),
        (2, rows[-3:]),
    ]:
        job.process(tables.create_df(spark, kind.feed, batch), batch_id)
    assert_same_rows(job.result(), run_sql(JOBS[kind][1], data)[1])


def test_a_live_feed_is_followed_and_bad_records_are_set_aside(spark, tmp_path):
    job = PairCounts(spark, tmp_path / "job")
    feed = tmp_path / "feed"
    feed.mkdir()
    query = job.start(job.read_feed(str(feed)), processingTime="0 seconds")
    try:
        for list_id, nbrs in enumerate([[(1, 1), (2, 2)], None, [(2, 2), (1, 1)]]):
            tables.create_df(spark, job.feed, [(list_id, None, nbrs)]).write.mode(
                "append"
            ).parquet(str(feed))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == [(1, 2, 2)]
    assert collect_rows(job.store.read("quarantine").select("list_id", "reason")) == [
        (1, "null_list")
    ]


def test_a_finished_backfill_can_be_run_again(spark, awkward_dir, tmp_path):
    first = collect_rows(streams.stream_scatter_edges(spark, awkward_dir, tmp_path))
    assert_same_rows(streams.stream_scatter_edges(spark, awkward_dir, tmp_path), first)
    store = AnchorSubgraphs(spark, tmp_path).store
    assert store.applied() == ["0", "1", "2"]
    assert (
        store.read("subgraphs").count()
        == store.read("subgraphs").distinct().count()
        == sum(row[2] for row in first)
    )
    with pytest.raises(ValueError, match="another number of batches"):
        streams.stream_scatter_edges(spark, awkward_dir, tmp_path, n_batches=5)


def test_upsert_records_its_months_and_takes_only_new_ones(spark, tmp_path):
    hour = tables.hour
    january = [
        (1, 2, hour(9), hour(743)),
        (3, 3, None, hour(0)),
        (None, 1, None, hour(0)),
    ]
    february = [(2, 1, hour(2), hour(744)), (2, 1, None, hour(744))]
    for name, log in (("first", january), ("second", january + february)):
        table = edges.edge_log_upsert(
            spark, tables.write_tables(tmp_path / name, edge_log=log), tmp_path / "out"
        )

    assert collect_rows(table) == [
        (1, 2, 3, hour(2).replace(tzinfo=None), hour(9).replace(tzinfo=None))
    ]
    store = EdgeHistory(spark, tmp_path / "out").store
    assert [re.sub(r":\d+(:\d+)-.*", r"\1", batch) for batch in store.applied()] == [
        "2024-01:3",
        "2024-02:2",
    ]
    assert_same_rows(
        store.read("quarantine").select("reason"), [("loop",), ("null_end",)]
    )

    grown = tables.write_tables(tmp_path / "third", edge_log=january + february * 2)
    with pytest.raises(ValueError, match="the loads of 2024-02 were applied as"):
        edges.edge_log_upsert(spark, grown, tmp_path / "out")

    next_load = tables.write_tables(
        tmp_path / "fourth", edge_log=[*february, (1, 2, hour(10), hour(745))]
    )
    for _ in range(2):
        table = edges.edge_log_upsert(spark, next_load, tmp_path / "out")
        assert collect_rows(table) == [
            (1, 2, 4, hour(2).replace(tzinfo=None), hour(10).replace(tzinfo=None))
        ]


@pytest.mark.parametrize(
    "job",
    [
        edges.edge_log_upsert,
        edges.edge_changes_merge,
        *[job for name, job in vars(streams).items() if "stream_" in name],
    ],
)
def test_a_rerun_on_other_rows_of_the_same_count_and_times_is_refused(
    spark, tmp_path, job
):
    def data(n):
        return tables.write_tables(
            tmp_path / str(n),
            edge_log=tables.logged(graphs.path(range(n, n + 3))),
            neighbor_lists=[(1, (0, 1), [(n, 1), (n + 1, 1)])],
            pair_anchors=[(1, (n, 1), (n + 1, 1), [(0, 1)])],
        )

    options = {"n_batches": 1} if job.__module__ == streams.__name__ else {}
    job(spark, data(1), tmp_path / "out", **options)
    with pytest.raises(ValueError, match="another|were applied as"):
        job(spark, data(7), tmp_path / "out", **options)


def test_merging_the_same_changes_twice_changes_nothing(spark, awkward_dir, tmp_path):
    first = collect_rows(edges.edge_changes_merge(spark, awkward_dir, tmp_path))
    store = ChangingEdges(spark, tmp_path).store
    quarantined = collect_rows(store.read("quarantine"))
    assert {row[-1] for row in quarantined} == {
        "unknown_op",
        "null_time",
        "null_end",
        "loop",
    }
    assert_same_rows(edges.edge_changes_merge(spark, awkward_dir, tmp_path), first)
    assert_same_rows(store.read("quarantine"), quarantined)


def test_the_store_compacts_and_never_shows_an_unfinished_batch(spark, tmp_path):
    layout = {
        "sums": Table("id bigint, n bigint", merge_by_sum("id")),
        "log": Table("id bigint"),
    }
    store = BatchStore(spark, str(tmp_path), layout, compact_after=2)
    with pytest.raises(RuntimeError), store.batch("lost") as write:
        write("log", spark.range(100, 105))
        raise RuntimeError
    for number in range(4):
        with store.batch(f"a.b/{number}") as write:
            write("sums", spark.range(2).selectExpr("id", "1L AS n"))
            if number == 1:
                write("log", spark.range(1))

    assert store.applied() == [f"a.b/{number}" for number in range(4)]
    assert_same_rows(store.read("sums"), [(0, 4), (1, 4)])
    assert store.parts("sums").count() == 4
    assert collect_rows(store.read("log")) == [(0,)]
    with pytest.raises(ValueError, match="already been applied"), store.batch("a.b/0"):
        pass


def test_compaction_leaves_one_file_of_a_table_that_fits_one_bucket(spark, tmp_path):
    store = BatchStore(
        spark, str(tmp_path), {"ids": Table("id bigint", key=["id"])}, compact_after=2
    )
    for number in range(3):
        with store.batch(str(number)) as write:
            write("ids", spark.range(10 * number, 10 * number + 10))
    assert len(store.read("ids").inputFiles()) == 1
    assert_same_rows(store.read("ids"), [(n,) for n in range(30)])


def total_file_bytes(files):
    return sum(Path(urlparse(file).path).stat().st_size for file in files)


def with_bucket_size(spark, n_rows):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS.key, n_rows)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 1000)
    return session


def make_feed_rows(feed, edges, number):
    """Edges as the rows of a feed's batch, which is later than those with a lower number."""
    if feed == "pair_anchors":
        return [(number, (src, 1), (dst, 1), [(0, 1)]) for src, dst in edges]
    at = tables.hour(number)
    return [
        (number, "add", *edge, at) if feed == "edge_changes" else (*edge, at, at)
        for edge in edges
    ]


def get_files_read_by_batch(job, edges, number):
    """Process a batch, and return the stored files that it opens."""
    opened, parts = set(), job.store.parts

    def recorded(*arguments):
        rows = parts(*arguments)
        opened.update(rows.inputFiles())
        return rows

    with mock.patch.object(job.store, "parts", recorded):
        job.process(
            tables.create_df(
                job.spark, job.feed, make_feed_rows(job.feed, edges, number)
            ),
            number,
        )
    return opened


@pytest.mark.parametrize(
    "kind",
    [AnchorSubgraphs, NodeDegrees, NewTriangles, TriangleCounts, TriangleEstimate],
)
def test_a_batch_beside_a_hub_reads_no_more_of_a_history_that_is_eight_times_as_long(
    spark, tmp_path, kind
):
    read = []
    for n_nodes in (7000, 56_000):
        options = {"fraction": 1.0} if kind is TriangleEstimate else {}
        job = kind(with_bucket_size(spark, 2000), tmp_path / str(n_nodes), **options)
        get_files_read_by_batch(
            job, graphs.bipartite([0], range(2, n_nodes)) + [(1, 2)], 0
        )
        read.append(total_file_bytes(get_files_read_by_batch(job, [(1, 0), (2, 1)], 1)))
    stored = [
        file
        for name, table in job.tables.items()
        if table.key
        for file in job.store.parts(name).inputFiles()
    ]
    assert 0 < read[1] < min(2.5 * read[0], total_file_bytes(stored) / 10)
    expected = {
        AnchorSubgraphs: [(0, n_nodes + 1, n_nodes + 1)],
        NodeDegrees: [(0, n_nodes - 1, tables.hour(1).replace(tzinfo=None))],
        NewTriangles: [(0, 1, 2, tables.hour(1).replace(tzinfo=None))],
        TriangleCounts: [(0, 1), (1, 1), (2, 1)],
        TriangleEstimate: [(n_nodes + 1, n_nodes, 1.0)],
    }
    assert_same_rows(
        job.result().where("id = 0") if kind is NodeDegrees else job.result(),
        expected[kind],
    )


def test_an_early_repeat_scans_the_edges_only_if_it_moves_a_latest_arrival(
    spark, tmp_path
):
    job = NodeDegrees(with_bucket_size(spark, 500), tmp_path)
    get_files_read_by_batch(job, graphs.bipartite([0], range(1, 8000)), 5)
    get_files_read_by_batch(job, [(0, -1), (1, -1)], 9)
    stored = set(job.store.parts("edges").inputFiles())
    assert len(get_files_read_by_batch(job, [(0, 1)], 3) & stored) < len(stored) / 4
    assert get_files_read_by_batch(job, [(1, -1)], 2) >= stored
    expected = [(-1, 2, 9), (0, 8000, 9), (1, 2, 3), (2, 1, 5)]
    expected = [
        (node, degree, tables.hour(hour).replace(tzinfo=None))
        for node, degree, hour in expected
    ]
    assert_same_rows(job.result().where("id <= 2"), expected)


def test_degrees_do_not_depend_on_the_order_of_the_loads(either, tmp_path):
    rng = random.Random(5)
    rows = [
        (rng.randrange(12), rng.randrange(4), None, tables.hour(rng.randrange(8)))
        for _ in range(120)
    ]
    job = NodeDegrees(either, tmp_path / "job")
    for end in (60, 100, 120):
        job.process(
            tables.create_df(either, job.feed, rows[max(end - 60, 0) : end]), end
        )
        so_far = tables.write_tables(tmp_path / str(end), edge_log=rows[:end])
        assert_same_rows(job.result(), run_sql(JOBS[NodeDegrees][1], so_far)[1])


def test_over_forty_batches_reads_and_files_stay_bounded_and_only_own_versions_are_removed(
    spark, tmp_path
):
    session = with_bucket_size(spark, 2000)
    get_files_read_by_batch(AnchorSubgraphs(session, tmp_path), [(-1, 0)], 0)
    job, read = AnchorSubgraphs(session, tmp_path), []
    job.store.compact_after = 3
    for number in range(1, 40, 2):
        get_files_read_by_batch(
            job, graphs.bipartite([number], range(0, 30_000, 10)), number
        )
        read.append(
            total_file_bytes(get_files_read_by_batch(job, [(1, 0)], number + 1))
        )
    assert collect_rows(job.result()) == [(0, 60_021, 60_001)]
    assert max(read[10:]) < min(
        2 * max(read[:10]),
        total_file_bytes(job.store.parts("subgraphs").inputFiles()) / 5,
    )
    assert len(list((tmp_path / "subgraphs").iterdir())) <= 12
    assert f"{tmp_path}/subgraphs/0000000000" in job.store.obsolete()


@pytest.mark.parametrize("kind", [NodeDegrees, NewTriangles, TriangleCounts])
def test_tables_in_buckets_give_the_same_results(spark, awkward_dir, tmp_path, kind):
    session, (order, statement) = with_bucket_size(spark, 30), JOBS[kind]
    job = open_job(kind, session, tmp_path, awkward_dir)
    job.store.compact_after = 1
    found = replay_feed(job, read_table(session, awkward_dir, kind.feed), order, 3)
    assert_same_rows(found, run_sql(statement, awkward_dir)[1])
