"""Validate and ingest delivered CSV files. Each file is accepted or rejected as a whole."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from shelfcast import schemas
from shelfcast.functions import csv_text
from shelfcast.functions.dates import parse_first_matching_format, parse_date
from shelfcast.functions.text import to_stored_name
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.csv_records import read_records, parse_file_contents
from shelfcast.sources.paths import StoragePath
from shelfcast.workspace import checkpoint_df

# Required columns for each kind of file.
SCHEMAS_BY_KIND = {
    "orders": schemas.ORDERS,
    "history": schemas.CATEGORY_HISTORY,
    "forecast": schemas.FORECAST,
}

# Record-level errors, in order of precedence for the file status.
_RECORD_ERRORS = ("bad_shape", "bad_date", "bad_number")


def validate_contents(files: DataFrame) -> DataFrame:
    """Validate files given as ``file_id, kind, content``; see ``compute_file_statuses``."""
    supported_files = files.filter(col("kind").isin(*SCHEMAS_BY_KIND)).select(
        "file_id", "kind", "content"
    )
    errors = [
        when(col("kind") == kind, _record_error(schema))
        for kind, schema in SCHEMAS_BY_KIND.items()
    ]
    return compute_file_statuses(
        parse_file_contents(supported_files), coalesce(*errors), "file_id", "kind"
    )


def parse_record_dates(files: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Return each record's ``date_text``, parsed ``date`` and first matching ``date_format``.

    Files with an invalid header or field count are skipped. Unparseable dates yield nulls.
    """
    malformed_files = validate_contents(files).filter(
        "status IN ('empty', 'bad_header', 'bad_shape')"
    )
    supported_files = files.filter(col("kind").isin(*SCHEMAS_BY_KIND)).select(
        "file_id", "kind", "content"
    )
    parseable_files = Lookup.computed(
        malformed_files.select("file_id"), ["file_id"]
    ).attach(supported_files, "anti")
    date_texts = [
        when(col("kind") == kind, _field_text(field))
        for kind, schema in SCHEMAS_BY_KIND.items()
        for field in schema
        if field.dataType == DateType()
    ]
    return (
        parse_file_contents(parseable_files)
        .filter("record_no > 0")
        .withColumn("date_text", coalesce(*date_texts))
        .withColumn(
            "reading", parse_first_matching_format(col("date_text"), date_formats)
        )
        .select("file_id", "record_no", "date_text", "reading.*")
    )


def header_columns(files: DataFrame) -> DataFrame:
    """List each file's header names with the normalized names they would be stored under."""
    header = csv_text.parse_header(get(csv_text.split_records(col("content")), 0))
    names = files.select("file_id", posexplode(header).alias("position", "source_name"))
    return names.withColumns(
        {
            "position": col("position") + 1,
            "stored_name": to_stored_name(col("source_name")),
        }
    )


def compute_file_statuses(
    records: DataFrame, error: Column, *file_keys: str
) -> DataFrame:
    """Return each file's ``status`` and either its ``first_bad_record`` or its ``records`` count.

    The status is the first match among ``empty``, ``bad_header``, ``bad_shape``, ``bad_date``,
    ``bad_number`` and ``ok``.
    """
    error_types = ("bad_header", *_RECORD_ERRORS)
    first_error_aggs = [
        expr(f"min(if(fault = '{name}', record_no, NULL)) AS {name}")
        for name in error_types
    ]
    first_bad_record = when(col("bad_header").isNull(), coalesce(*_RECORD_ERRORS))
    status = coalesce(
        when(col("records").isNull(), "empty"),
        *[when(col(name).isNotNull(), name) for name in error_types],
        lit("ok"),
    )
    return (
        records.withColumn("fault", error)
        .groupBy(*file_keys)
        .agg(F.max("record_no").alias("records"), *first_error_aggs)
        .select(
            *file_keys,
            status.alias("status"),
            first_bad_record.alias("first_bad_record"),
            when(status == "ok", col("records")).alias("records"),
        )
    )


def quarantine_files(
    records: DataFrame, schema: StructType, quarantine_dir: str
) -> DataFrame:
    """Write a Parquet report of invalid files and their rejection reasons to ``quarantine_dir``.

    Overwrite any previous report and return the new one. The source files are not moved.
    """
    statuses = compute_file_statuses(records, _record_error(schema), "file")
    rejected = checkpoint_df(statuses.filter("status != 'ok'").drop("records"))
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return rejected


def ingest_valid_files(
    records: DataFrame, schema: StructType, quarantine_dir: str
) -> DataFrame:
    """Quarantine invalid files and return ``file, record_no`` and typed columns for valid ones."""
    rejected = quarantine_files(records, schema, quarantine_dir)
    accepted = Lookup.of(rejected, ["file"]).attach(
        records.filter("record_no > 0"), "anti"
    )
    typed_columns = [
        _field_text(field).try_cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return accepted.select("file", "record_no", *typed_columns)


def ingest_folder(
    spark: SparkSession, input_dir: str, kind: str, quarantine_dir: str
) -> DataFrame:
    """Ingest a directory of files of one kind in ``SCHEMAS_BY_KIND``; see ``ingest_valid_files``."""
    return ingest_valid_files(
        read_records(spark, input_dir), SCHEMAS_BY_KIND[kind], quarantine_dir
    )


def unpack_contents(files: DataFrame, output_dir: str) -> None:
    """Write each ``file_id, content`` row to ``<output_dir>/<file_id>.csv``.

    Executors write each file under a temporary name and rename it once complete, so tasks are safe
    to retry and a stream may already be watching the directory.
    """
    filesystem, root = StoragePath(files.sparkSession, output_dir).for_executors()
    filesystem.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() if content.is_valid else b"")
                filesystem.move(temp_path, posixpath.join(root, f"{file_id}.csv"))
            yield batch.select(["file_id"])

    written_ids = files.select("file_id", "content").mapInArrow(
        write_files, "file_id BIGINT"
    )
    written_ids.write.format("noop").mode("append").save()


def unpacked_file_id(file: Column | str = "file") -> Column:
    """Extract the ``file_id`` from the path of a file written by ``unpack_contents``."""
    return (
        substring_index(substring_index(file, "/", -1), ".", 1)
        .cast("long")
        .alias("file_id")
    )


def _field_text(field: StructField) -> Column:
    return nullif(csv_text.unquoted(csv_text.get_field_by_name(field.name)), lit(""))


def _record_error(schema: StructType) -> Column:
    """Return a record's highest-precedence validation error, or null if it is valid."""
    dates = [_field_text(field) for field in schema if field.dataType == DateType()]
    numbers = [_field_text(field) for field in schema if field.dataType == DoubleType()]
    invalid_dates = [date.isNotNull() & parse_date(date).isNull() for date in dates]
    invalid_numbers = [~number.rlike(csv_text.DECIMAL_PATTERN) for number in numbers]
    is_valid_header = reduce(and_, map(csv_text.header_has_once, schema.names))
    return (
        when(col("record_no") == 0, when(~is_valid_header, "bad_header"))
        .when(array_size("fields") != array_size("header"), "bad_shape")
        .when(reduce(or_, invalid_dates), "bad_date")
        .when(reduce(or_, invalid_numbers), "bad_number")
    )
