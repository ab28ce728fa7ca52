"""Tests for edge file import and export, and for job output tables."""

import pytest

from tests.support import graphs, tables
from tests.support.compare import assert_same_rows, collect_rows
from tightknit import read_edges, write_edges
from tightknit.jobs import cliques, edges
from tightknit.sources.edge_files import FORMATS, parse_edge_lines

pytestmark = pytest.mark.concurrent


def test_parses_all_line_types(spark):
    lines_df = spark.createDataFrame(
        [row[:1] for row in tables.EDGE_LINE_CASES], "line string"
    )
    assert_same_rows(parse_edge_lines(lines_df), tables.EDGE_LINE_CASES)


@pytest.mark.parametrize("file_format", FORMATS)
def test_edges_round_trip(spark, tmp_path, file_format):
    rows = [(graphs.LOWEST, graphs.HIGHEST), (0, -1), (2**53 + 1, 2**32), (0, -1)]
    write_edges(graphs.create_edges_df(spark, rows), f"{tmp_path}/edges", file_format)
    assert_same_rows(read_edges(spark, f"{tmp_path}/edges", file_format), rows)


def test_text_export_rejects_null_endpoint(spark, tmp_path):
    with pytest.raises(Exception, match="cannot hold a null end"):
        write_edges(
            graphs.create_edges_df(spark, [(1, 2), (1, None)]),
            f"{tmp_path}/edges",
            "text",
        )


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown edge format"):
        write_edges(graphs.create_edges_df(spark, [(1, 2)]), str(tmp_path), "xml")
    with pytest.raises(ValueError, match="unknown edge format"):
        read_edges(spark, str(tmp_path), "xml")


@pytest.mark.parametrize(
    "columns, message",
    [
        (["id AS src"], "no column 'dst'"),
        (["string(id) AS src", "id AS dst"], "'src' must be an integer"),
    ],
)
def test_invalid_edge_schema_raises_descriptive_error(
    spark, tmp_path, columns, message
):
    spark.range(1).selectExpr(*columns).write.parquet(f"{tmp_path}/edges")
    with pytest.raises(ValueError, match=message):
        cliques.count_cliques(spark, f"{tmp_path}/edges")


def test_text_import_skips_comments_and_rejects_malformed_lines(spark, tmp_path):
    (tmp_path / "good.txt").write_text("# from to\n\n1 2\r\n3\t4")
    assert_same_rows(
        read_edges(spark, f"{tmp_path}/good.txt", "text"), [(1, 2), (3, 4)]
    )
    # The malformed line is synthetic test data.
    (tmp_path / "bad.txt").write_text("1 2\n3,4\n")
    with pytest.raises(Exception, match="malformed edge line: 3,4"):
        cliques.count_cliques(spark, f"{tmp_path}/bad.txt", file_format="text")


def test_counts_cliques_in_folders_of_text_files(spark, tmp_path):
    # The malformed line is synthetic test data.
    files = {
        "a b+c/1.txt": "1 2\n2 3\nbroken\n",
        "a b+c/x/2.txt": "# more\n3 1\n\n2 1\n",
        "quiet/x/1": "# no\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    cliques.count_cliques_in_folders(spark, f"{tmp_path}/in", (3,), tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/counts"),
        [("a b+c", 3, 3, 3, 1), ("quiet", 3, 0, 0, 0)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_rows(quarantine_df.select("file_name", "line")) == [
        ("1.txt", "broken")
    ]


def test_ingest_rerun_overwrites_output(spark, tmp_path):
    for name in ("old", "new"):
        lines = [(name, "f", 1, "2 1"), (name, "f", 2, "x"), (name, "f", 3, "")]
        edges.edge_list_ingest(
            spark,
            tables.write_tables(tmp_path / name, edge_lines=lines),
            tmp_path / "out",
        )
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "out" / "edges").glob("graph_name=*")
    ] == ["graph_name=new"]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/edges")) == [(2, 1, "new")]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_rows(
        quarantine_df.select("graph_name", "file_name", "line_no", "line")
    ) == [("new", "f", 2, "x")]


def test_malformed_exported_line_is_quarantined_with_source_file_name(spark, tmp_path):
    data_dir = tables.write_tables(
        tmp_path / "data",
        edge_lines=[("A b", "x/1.txt", 1, "1 2"), ("A b", "2.txt", 1, "broken")],
    )
    cliques.clique_count_from_files(spark, data_dir, tmp_path / "out", (3,))
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_rows(quarantine_df.select("graph_name", "file_name", "line")) == [
        ("A b", "2.txt", "broken")
    ]


def test_job_does_not_overwrite_directory_it_did_not_create(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "edges").mkdir()
    (tmp_path / "edges" / "mine.txt").write_text("1 2\n")
    with pytest.raises(FileExistsError):
        edges.edge_list_ingest(spark, awkward_dir, tmp_path)
    assert (tmp_path / "edges" / "mine.txt").exists()
