"""Tests for shuffles, disk usage and recomputation in training and forecasting."""

import re
import time
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from shelfcast import workspace
from shelfcast.functions import frames
from shelfcast.queries import forecasting
from shelfcast.queries.demand import future_horizon, prepare_daily_demand
from tests.support import stop_after


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on(target, name):
    return mock.patch.object(target, name, wraps=getattr(target, name))


def test_materialized_stage_releases_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 30
    stage_df = workspace.RunFolder(spark).table(
        "numbers", lambda: spark.range(100).repartition(2)
    )
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files and stage_df.count() == 100


@pytest.mark.parametrize("n", [2, 31, 60])
def test_sparse_frame_statistics_skip_full_pass_and_match_exactly(n):
    values = np.random.default_rng(0).poisson(3, 600) / 7
    sizes = np.array([20, 380, 200])
    values[[250, 590]] = np.inf, np.nan
    indices = np.array([0, 19, 90, 200, 260, 399, 589, 599])
    all_stats = frames.frame_statistics(values, sizes, np.arange(600), n, 1, (31, 90))
    with stop_after(0, frames, "_over_frames"):
        sparse_stats = frames.frame_statistics(values, sizes, indices, n, 1, (31, 90))
    np.testing.assert_equal(
        sparse_stats, {name: stat[indices] for name, stat in all_stats.items()}
    )
