"""Global row numbering in sort order without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from shelfcast.workspace import checkpoint_df

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 0,
    ranges: int | None = None,
) -> NumberedRows:
    """Add a consecutive ``position`` column ordered by ``order_by``, which should have no ties.

    The rows are range-partitioned, sorted and checkpointed, so positions are stable if an executor
    is lost. Each partition is then offset by the total size of the preceding partitions. The result
    preserves partition order. ``ranges`` sets the number of partitions; by default Spark chooses.
    """
    if ranges is None:
        sorted_df = checkpoint_df(df.orderBy(*order_by))
    else:
        sorted_df = checkpoint_df(
            df.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by)
        )
    sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    partitions = range(max(sizes, default=0))
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in partitions), initial=start
    )
    offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[spark_partition_id()]"
    )
    position = offset + monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    return NumberedRows(sorted_df.withColumn("position", position), sum(sizes.values()))
