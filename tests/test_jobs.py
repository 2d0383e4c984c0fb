"""End-to-end tests for the forecast job and the scheduled pipeline."""

import datetime
from dataclasses import replace

import pytest

from shelfcast import cli
from shelfcast.queries.demand import future_horizon, spike_report
from shelfcast.queries.seasonality import seasonal_correction_job
from shelfcast.sources.tables import Table
from shelfcast.workspace import RunFolder
from tests.support import assert_same_rows

TINY_OPTIONS = "--trees 1 1 --depth 2 2 --trials 1 --blocks 1 --days-earlier 0".split()


def test_cli_runs_query(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "spikes")
    cli.main(
        ["query", "demand.spike_report", "--data", odd_dir, "--output", output_path]
    )
    assert_same_rows(spark.read.parquet(output_path), spike_report(spark, odd_dir))
    with pytest.raises(SystemExit):
        cli.main(["query", "demand.nothing", "--data", odd_dir])


def test_cli_help_lists_queries_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert f"demand.spike_report\n    {spike_report.__doc__}" in help_text
    assert (
        "stored_plans" not in help_text and "features.future_horizon" not in help_text
    )
