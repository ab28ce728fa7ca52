"""Tests that the CLI exposes every job and its parameters."""

import pytest

from tests.support import graphs
from tests.support.compare import assert_same_rows
from tightknit import cli
from tightknit.jobs import lists


def test_parses_flags_into_typed_parameters():
    args = cli.build_parser().parse_args(
        ["neighbor_pairs", "data", "--strict", "--output-dir", "out"]
    )
    assert (args.job, args.data_dir, args.output_dir) == (
        lists.neighbor_pairs,
        "data",
        "out",
    )
    assert args.strict is True


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    main_help = parser.format_help()
    for name in cli.get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in main_help


def test_counts_cliques_from_text_file(spark, tmp_path):
    (tmp_path / "edges.txt").write_text(
        "\n".join(f"{src} {dst}" for src, dst in graphs.complete(range(5)))
    )
    flags = ["--file-format", "text", "--k", "3", "5", "--save", f"{tmp_path}/n"]
    cli.main(["count_cliques", f"{tmp_path}/edges.txt", *flags])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/n"), [(3, 10), (5, 1)])
