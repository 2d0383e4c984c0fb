"""Streaming tests covering out-of-order input, restarts and replayed micro-batches."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from shelfcast import schemas
from shelfcast.queries import tables_sql
from shelfcast.queries.tables import stored_plans
from shelfcast.sources.datasets import stream_parquet
from shelfcast.streaming.plan_updates import follow_plan_updates
from shelfcast.streaming.runs import StreamRun
from tests.support import assert_same_rows, run_sql


class CrashingRun(StreamRun):
    """A run that fails after writing a micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream_df, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("made-up crash")

        return super().start(stream_df, write_and_crash)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def feed(spark, inbox):
    return stream_parquet(spark, str(inbox), schemas.ORDER_FEED)


def run_stream_to_completion(
    inbox: Path, start_query: Callable, crash: bool = False
) -> None:
    checkpoint_dir = str(inbox.parent / "checkpoint")
    if crash:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(CrashingRun(checkpoint_dir)).awaitTermination()
    start_query(StreamRun(checkpoint_dir)).awaitTermination()


def deliver_in_batches(
    data_dir: str, dataset: str, inbox: Path, start_query: Callable
) -> None:
    table = pq.read_table(f"{data_dir}/{dataset}.parquet")
    for batch_index in range(3):
        pq.write_table(table[batch_index::3], inbox / f"{batch_index}.parquet")
        run_stream_to_completion(inbox, start_query, crash=batch_index == 1)


def test_plan_updates(spark, odd_dir, inbox):
    plans_table = stored_plans(spark, odd_dir, ("art", "date"))
    updates_df = stream_parquet(spark, str(inbox), schemas.PLAN_UPDATES)
    deliver_in_batches(
        odd_dir,
        "plan_updates",
        inbox,
        partial(follow_plan_updates, updates_df, plans_table),
    )
    assert_same_rows(plans_table.read(), run_sql(odd_dir, tables_sql.CORRECTED_PLANS))


def test_stream_parquet_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_parquet(spark, str(tmp_path / "misspelt"), schemas.ORDER_FEED)
