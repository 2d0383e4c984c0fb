"""Read CSV files as numbered records: ``file, header, record_no, fields``.

Record 0 is the header. A file with no records yields one row in which every column except ``file``
is null. Fields keep their enclosing quotes.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.csv_text import parse_header, split_fields, split_records
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.paths import StoragePath
from shelfcast.workspace import checkpoint_df

# Files up to this size are read by a single task. Larger files are read in blocks.
WHOLE_FILE_LIMIT_BYTES = 64 * 2**20
# A longer record implies an unbalanced quote. Its lines are not merged, and its file is invalid.
RECORD_LIMIT_BYTES = 64 * 2**20

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILE_PATH_EXPR = "_metadata.file_path AS file"


def scan_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return one row per non-empty file. Files are only opened if ``content`` is selected."""
    return reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)


def has_large_file(scan: DataFrame) -> bool:
    return not scan.filter(_is_large()).isEmpty()


def select_file_contents(scan: DataFrame) -> DataFrame:
    """Select ``file`` and ``content``, with null content for files over the size limit."""
    small_files = scan.filter(~_is_large()).selectExpr(
        _FILE_PATH_EXPR, "string(content) AS content"
    )
    return small_files.unionByName(
        scan.filter(_is_large()).selectExpr(_FILE_PATH_EXPR), allowMissingColumns=True
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a file or of all files in a directory."""
    scan = scan_files(spark.read, path)
    small_files = (
        select_file_contents(scan)
        .filter("content IS NOT NULL")
        .union(find_empty_files(spark, path))
    )
    if not has_large_file(scan):
        return parse_file_contents(small_files)
    return parse_file_contents(small_files).union(
        read_in_blocks(spark, path, _is_large())
    )


def read_batch_records(contents: DataFrame, path: str) -> DataFrame:
    """Read the records of one micro-batch of ``select_file_contents`` over directory ``path``."""
    contents = checkpoint_df(contents)
    records = parse_file_contents(contents.filter("content IS NOT NULL"))
    # Safe to collect: a micro-batch has a byte limit, so it contains few large files.
    large_file_paths = [
        row.file for row in contents.filter("content IS NULL").collect()
    ]
    if not large_file_paths:
        return records
    in_batch = col("_metadata.file_path").isin(large_file_paths)
    return records.union(read_in_blocks(contents.sparkSession, path, in_batch))


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file`` and an empty ``content`` for the zero-byte files that Spark's readers skip.

    The directory is listed on an executor, which returns only the empty files.
    """
    location = StoragePath(spark, path)
    uri, (filesystem, root) = location.uri, location.for_executors()

    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_info = filesystem.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(FileSelector(root))
        )
        empty_paths = [
            e.path
            for e in entries
            if e.size == 0 and not e.base_name.startswith((".", "_"))
        ]
        file_uris = [
            uri + quote(file_path.removeprefix(root)) for file_path in empty_paths
        ]
        yield pa.record_batch({"file": pa.array(file_uris, pa.string())})

    empty_files = spark.range(1, numPartitions=1).mapInArrow(
        list_empty_files, "file STRING"
    )
    return checkpoint_df(empty_files).withColumn("content", lit(""))


def parse_file_contents(files: DataFrame) -> DataFrame:
    """Parse whole files from the ``content`` column into records, keeping the other columns."""
    other_columns = [name for name in files.columns if name != "content"]
    return (
        files.select(*other_columns, split_records(col("content")).alias("records"))
        .withColumn("header", parse_header(get("records", 0)))
        .select(
            *other_columns,
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .withColumn("record_no", col("record_no").cast("long"))
        .withColumn("fields", split_fields(col("record")))
        .drop("record")
    )


def read_in_blocks(
    spark: SparkSession, path: str, chosen: Column | None = None
) -> DataFrame:
    """Read records with one task per block. ``chosen`` is an optional ``_metadata`` file filter."""
    chosen = lit(True) if chosen is None else chosen
    raw_lines = spark.read.text(path, lineSep="\n").filter(chosen)
    numbered_lines = _assign_record_numbers(
        raw_lines.selectExpr(
            _FILE_PATH_EXPR, "_metadata.file_block_start AS block", "value AS line"
        )
    )
    record_lines = numbered_lines.filter("continues OR has_text")
    is_single_line = expr("NOT continues AND flips = 0")
    records = (
        record_lines.filter(is_single_line)
        .select("file", "record_no", "line")
        .union(_merge_multiline_records(record_lines.filter(~is_single_line)))
        .withColumn("record", regexp_replace("line", r"\r\z", ""))
    )
    header_records = records.filter("record_no = 0").select(
        "file", parse_header(col("record")).alias("header")
    )
    files = scan_files(spark.read, path).filter(chosen).selectExpr(_FILE_PATH_EXPR)
    headers = Lookup.computed(files.join(header_records, "file", "left"), ["file"])
    return (
        headers.attach(records)
        .select(
            "file", "header", "record_no", split_fields(col("record")).alias("fields")
        )
        .unionByName(headers.rows.filter("header IS NULL"), allowMissingColumns=True)
    )


def _merge_multiline_records(record_lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one ``line``, empty if it exceeds ``RECORD_LIMIT_BYTES``."""
    record_key = ["file", "record_no"]
    sizes = record_lines.groupBy(*record_key).agg(
        F.sum(octet_length("line") + 1).alias("size")
    )
    oversized = Lookup.computed(
        sizes.filter(col("size") > RECORD_LIMIT_BYTES).drop("size"), record_key
    )
    lines = sort_array(collect_list(struct("block", "place", "line")))["line"]
    merged = (
        oversized.attach(record_lines, "anti")
        .groupBy(*record_key)
        .agg(array_join(lines, "\n"))
    )
    return merged.union(oversized.rows.withColumn("line", lit("")))


def _is_large() -> Column:
    # Spark evaluates this predicate against the file listing, without opening any files.
    return col("_metadata.file_size") > WHOLE_FILE_LIMIT_BYTES


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``record_no`` and a flag for whether it ``continues`` a quoted field.

    A line starts inside a quoted field if an odd number of quotes precede it. Each block counts its
    records for both starting parities, and the quote count of the preceding blocks selects one.
    """
    block_window = Window.partitionBy("file", "block").orderBy("place")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    record_counts = {
        f"records_if_{parity}": count_if(expr(f"has_text AND parity = {parity}")).over(
            running_window
        )
        for parity in (0, 1)
    }
    lines_with_counts = checkpoint_df(
        lines.withColumn("place", monotonically_increasing_id())
        .withColumns(
            {"flips": quote_count % 2, "has_text": ~col("line").isin("", "\r")}
        )
        .withColumn("parity", (F.sum("flips").over(running_window) - col("flips")) % 2)
        .withColumns(record_counts)
    )
    records_in_block = expr("if(block_parity = 0, records_if_0, records_if_1)")
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        lines_with_counts.groupBy("file", "block")
        .agg(
            F.sum("flips").alias("flips"),
            *[F.max(name).alias(name) for name in record_counts],
        )
        .withColumn(
            "block_parity", zeroifnull(F.sum("flips").over(preceding_window)) % 2
        )
        .withColumn(
            "records_before", zeroifnull(F.sum(records_in_block).over(preceding_window))
        )
        .select("file", "block", "block_parity", "records_before")
    )
    return (
        Lookup.computed(block_offsets, ["file", "block"])
        .attach(lines_with_counts)
        .withColumns(
            {
                "continues": col("parity") != col("block_parity"),
                "record_no": col("records_before") + records_in_block - 1,
            }
        )
    )
