import csv
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, md5
from shelfcast.plans import export
from shelfcast.plans.export import export_sorted
from shelfcast.queries import files, streams
from shelfcast.sources import csv_records, deliveries
from tests.brute_force import parse_csv_rows, read_dataset_rows, read_delivery
from tests.support import setting, collect_sorted_tuples

# Synthetic edge-case strings.
TEXTS = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "007",
    "a,b",
    '"',
    '""',
    'q"r',
    "\\",
    'a\\"',
    "#",
    "é😀",
]
TEXTS += ["x\ny", "x\r\ny", "x\ry", "\n\n", '"\n"\n', "long\n" * 500]


@pytest.fixture(params=["whole files", "blocks"])
def reading(request, spark, monkeypatch):
    """Read files whole, or force the large-file path with blocks that split quoted fields."""
    if request.param == "whole files":
        yield
        return
    monkeypatch.setattr(csv_records, "WHOLE_FILE_LIMIT_BYTES", 0)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        yield


def parse_expected_deliveries(data_dir: str, *kinds: str) -> list[tuple]:
    csv_files = [
        file
        for file in read_dataset_rows(data_dir, "csv_files")
        if file["kind"] in kinds
    ]
    return [
        (f["file_id"], f["kind"], *read_delivery(f["kind"], f["content"]))
        for f in csv_files
    ]


def test_validation_results_match_reference_parser(spark, data_dir):
    expected = [
        (
            file_id,
            kind,
            status,
            first_bad_record,
            len(records) if status == "ok" else None,
        )
        for file_id, kind, status, first_bad_record, records in parse_expected_deliveries(
            data_dir, *deliveries.SCHEMAS_BY_KIND
        )
    ]
    assert collect_sorted_tuples(files.validate_csv_files(spark, data_dir)) == sorted(
        expected, key=repr
    )


def test_header_names_match_reference_parser(spark, data_dir):
    expected = [
        (file["file_id"], position, name, name.replace(" ", "_"))
        for file in read_dataset_rows(data_dir, "csv_files")
        for header in parse_csv_rows(file["content"])[:1]
        for position, name in enumerate(header, start=1)
    ]
    assert collect_sorted_tuples(
        files.normalize_header_names(spark, data_dir)
    ) == sorted(expected, key=repr)


def test_order_records_match_reference_parser(spark, data_dir, reading):
    expected = [
        (
            file_id,
            record_number,
            record["art"],
            record["date"],
            record["amount"],
            record["category"],
        )
        for file_id, *_, records in parse_expected_deliveries(data_dir, "orders")
        for record_number, record in enumerate(records, start=1)
    ]
    assert collect_sorted_tuples(files.ingest_order_files(spark, data_dir)) == sorted(
        expected, key=repr
    )


def test_seasonal_records_match_reference_parser(spark, data_dir):
    expected = [
        (
            file_id,
            record_number,
            kind,
            row["date"],
            row["amount"],
            row.get("art"),
            row["category"],
        )
        for file_id, kind, *_, records in parse_expected_deliveries(
            data_dir, "history", "forecast"
        )
        for record_number, row in enumerate(records, start=1)
    ]
    assert collect_sorted_tuples(
        files.ingest_seasonal_files(spark, data_dir)
    ) == sorted(expected, key=repr)


def test_streaming_totals_match_reference_parser(spark, data_dir):
    lines_by_key = defaultdict(list)
    for file_id, *_, records in parse_expected_deliveries(data_dir, "orders"):
        for record in records:
            lines_by_key[record["art"], record["date"]].append(
                (file_id, record["amount"] or 0.0)
            )
    expected = [
        (*key, sum(amount for _, amount in lines), len(lines), len(dict(lines)))
        for key, lines in lines_by_key.items()
        if None not in key
    ]
    assert collect_sorted_tuples(streams.stream_order_files(spark, data_dir)) == sorted(
        expected, key=repr
    )


def test_rejected_files_are_quarantined_with_reason(spark, odd_dir, reading):
    delivery_dir, quarantine_dir = files.prepare_delivery_folders(
        spark, odd_dir, "orders"
    )
    deliveries.ingest_folder(spark, delivery_dir, "orders", quarantine_dir)
    quarantine_df = spark.read.parquet(quarantine_dir)
    expected = [
        (file_id, status, first_bad_record)
        for file_id, _, status, first_bad_record, _ in parse_expected_deliveries(
            odd_dir, "orders"
        )
        if status != "ok"
    ]
    actual_df = quarantine_df.select(
        deliveries.unpacked_file_id(), "status", "first_bad_record"
    )
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(expected)


@pytest.mark.parametrize(
    "query",
    [
        files.validate_csv_files,
        files.ingest_order_files,
        files.ingest_seasonal_files,
        streams.stream_order_files,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_rejects_file_without_buffering_oversized_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_LIMIT_BYTES", 0)
    monkeypatch.setattr(csv_records, "RECORD_LIMIT_BYTES", 100)
    csv_path = tmp_path / "orders.csv"
    quarantine_dir = str(tmp_path / "quarantine")
    csv_path.write_text(
        'art,date,orders,category\na,2024-01-01,1,32"\n' + "a,2024-01-01,1,c\n" * 9
    )
    assert (
        deliveries.ingest_folder(
            spark, str(csv_path), "orders", quarantine_dir
        ).collect()
        == []
    )
    assert collect_sorted_tuples(spark.read.parquet(quarantine_dir).drop("file")) == [
        ("bad_shape", 1)
    ]


def test_export_is_globally_sorted_in_filename_order(spark, tmp_path):
    lines_df = spark.range(60_000).select(
        col("id").alias("line_id"),
        md5(col("id").cast("string")).alias("art"),
        *[lit(None).alias(name) for name in ("date", "orders", "category")],
    )
    # Spark's file counter sorts incorrectly from 1,000 on, so the export must ignore this limit.
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "5"):
        export_sorted(lines_df, str(tmp_path))
    part_files = sorted(tmp_path.glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert 1 < len(part_files) <= 8
    assert [int(row["position"]) for row in rows] == list(range(1, 60_001))
    assert [row["art"] for row in rows] == sorted(row["art"] for row in rows)


def test_large_export_is_split_by_target_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "FILE_BYTES", 20_000)
    lines_df = spark.range(5000).selectExpr(
        "id AS line_id", "'a' AS art", "DATE'2024-01-01' AS date", "1D AS orders"
    )
    export_sorted(
        lines_df.selectExpr("*", "repeat('c', 80) AS category"), str(tmp_path)
    )
    part_files = sorted(tmp_path.glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert max(path.stat().st_size for path in part_files) < 2 * export.FILE_BYTES
    assert [(int(row["position"]), int(row["line_id"])) for row in rows] == [
        (line_id + 1, line_id) for line_id in range(5000)
    ]
