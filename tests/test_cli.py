"""Tests for the CLI, settings and scratch folder resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playledger import cli
from playledger.jobs import JOBS
from playledger.schemas import EVENT_LOG, INPUTS
from playledger.sources import workspace
from playledger.sources.inputs import get_or_seed_table
from tests.support import configured


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_job_accepts_parameters_as_cli_options(spark, odd_dir, out_dir):
    cli.main(["recent_hours", odd_dir, "--limit", "3", "--save", out_dir])
    assert sorted(row.position for row in spark.read.parquet(out_dir).collect()) == [
        1,
        2,
        3,
    ]


def test_tables_and_unused_folders_are_listed(spark, odd_dir, out_dir, capsys):
    cli.main(["tables", odd_dir])
    assert capsys.readouterr().out.split() == sorted(layout.name for layout in INPUTS)

    get_or_seed_table(spark, odd_dir, out_dir, EVENT_LOG).drop([20251026])
    cli.main(["tables", out_dir])
    cli.main(["unused", out_dir])
    table, folder = capsys.readouterr().out.split()
    assert table == "event_log" and folder.endswith("event_date=20251026")


def test_output_folder_precedence_is_explicit_then_configured_then_shared(spark):
    with configured(spark, output_dir="configured"):
        assert [
            workspace.resolve_output_folder(spark, explicit_dir)
            for explicit_dir in ("given", None)
        ] == ["given", "configured"]
    assert workspace.resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
