"""Apply a stream of updates to the plans table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.plan_updates import UPDATABLE_COLUMNS, resolve_latest_values
from shelfcast.sources.parted_tables import PartedTable
from shelfcast.sources.tables import Table
from shelfcast.streaming.runs import StreamRun


def follow_plan_updates(
    calls: DataFrame,
    plans: PartedTable | Table,
    run: StreamRun,
    settable: Sequence[str] = UPDATABLE_COLUMNS,
) -> StreamingQuery:
    """Apply updates as they arrive. For a ``PartedTable``, only affected partitions are rewritten.

    The streaming state tracks the highest ``update_id`` for each row and column, so late updates
    never overwrite newer values and replaying a batch is idempotent.
    """
    latest_df = resolve_latest_values(calls, settable)
    return run.start(latest_df, lambda batch_df, _: plans.update_by_key(batch_df))
