"""Export of order lines sorted by product and date."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, concat_ws, octet_length
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast import schemas
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.numbering import number_rows
from shelfcast.session import SHUFFLE_PARTITIONS_KEY, task_count
from shelfcast.sources.csv_files import write_csv

SORTED_ORDERS_SCHEMA = StructType(
    [StructField("position", LongType()), *schemas.ORDER_LINES]
)

# Spark pads part file numbers to five digits, so at most this many sort correctly by name.
_MAX_FILES = 100_000
# Approximate maximum file size. Multiline CSV is not splittable, so one task reads a whole file.
FILE_BYTES = 64 * 2**20
# Generous estimate of the bytes used by a row's numbers, date and separators.
_ROW_OVERHEAD_BYTES = 48


def export_sorted(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with all lines as CSV, numbered from 1 by product, date and ``line_id``.

    Null products and dates sort last. Reading the files in name order preserves the sort order.
    """
    if int(lines.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)) > _MAX_FILES:
        raise ValueError(
            f"a sorted export needs {SHUFFLE_PARTITIONS_KEY} of at most {_MAX_FILES}"
        )
    lines = schemas.conform_to_schema(lines, schemas.ORDER_LINES).withColumn(
        "orders", nan_to_null("orders")
    )
    order_by = [asc_nulls_last(name) for name in ("art", "date", "line_id")]
    numbered = number_rows(lines, order_by, start=1, ranges=_estimate_file_count(lines))
    write_csv(numbered.rows.select(*SORTED_ORDERS_SCHEMA.names), path)


def _estimate_file_count(lines: DataFrame) -> int:
    line_bytes = octet_length(concat_ws("", "art", "category")) + _ROW_OVERHEAD_BYTES
    min_files = ceil((lines.agg(F.sum(line_bytes)).first()[0] or 0) / FILE_BYTES)
    return min(max(min_files, task_count(lines.sparkSession)), _MAX_FILES)
