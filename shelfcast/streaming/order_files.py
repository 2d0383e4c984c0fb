"""Maintain daily totals from order files arriving in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast import schemas
from shelfcast.functions.aggregates import total
from shelfcast.sources import csv_records, deliveries
from shelfcast.sources.datasets import file_stream_reader
from shelfcast.sources.parted_tables import PartedTable
from shelfcast.streaming.runs import StreamRun
from shelfcast.workspace import checkpoint_df

_KEY = ["art", "date"]
_SUM_COLUMNS = ("orders", "lines", "files")
_COLUMNS = {
    "art": "STRING",
    "date": "DATE",
    "orders": "DOUBLE",
    "lines": "BIGINT",
    "files": "BIGINT",
    "last_batch": "BIGINT",
}


def follow_order_files(
    input_dir: str, table: PartedTable, quarantine_dir: str, run: StreamRun
) -> StreamingQuery:
    """Add each valid file in ``input_dir`` to the totals per product and day, exactly once.

    Each row records the ID of the last batch merged into it, so replaying a batch after a restart
    has no effect. Rejected files are listed by batch under ``quarantine_dir``.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        records_df = csv_records.read_batch_records(files_df, input_dir)
        valid_df = deliveries.ingest_valid_files(
            records_df, schemas.ORDERS, f"{quarantine_dir}/batch={batch_id}"
        )
        # Zero-byte files never appear in a micro-batch, so list them under a sentinel batch ID.
        empty_files_df = csv_records.find_empty_files(table.spark, input_dir)
        empty_records_df = csv_records.parse_file_contents(empty_files_df)
        deliveries.quarantine_files(
            empty_records_df, schemas.ORDERS, f"{quarantine_dir}/batch=-1"
        )
        _merge_batch_idempotently(table, _aggregate_daily_totals(valid_df), batch_id)

    table.create(_COLUMNS, _KEY)
    stream_df = csv_records.scan_files(file_stream_reader(table.spark), input_dir)
    return run.start(csv_records.select_file_contents(stream_df), process_batch)


def _aggregate_daily_totals(records_df: DataFrame) -> DataFrame:
    return (
        records_df.filter("art IS NOT NULL AND date IS NOT NULL")
        .groupBy(*_KEY)
        .agg(
            total("orders").alias("orders"),
            count("*").alias("lines"),
            count_distinct("file").alias("files"),
        )
    )


def _merge_batch_idempotently(
    table: PartedTable, totals_df: DataFrame, batch_id: int
) -> None:
    totals_df = checkpoint_df(
        totals_df.withColumn("last_batch", lit(batch_id).cast("long"))
    )
    existing_df = table.read(table.parts_of(totals_df))
    new_df = totals_df.join(
        existing_df.filter(col("last_batch") >= batch_id), _KEY, "anti"
    )
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    last_batch = F.max("last_batch").alias("last_batch")
    table.replace_parts(
        existing_df.unionByName(new_df).groupBy(*_KEY).agg(*sums, last_batch)
    )
