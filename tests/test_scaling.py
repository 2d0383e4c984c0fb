"""Tests for the operators that distribute work and the query plans that rely on them."""

import gzip
import re
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators.lookup import Lookup
from shelfcast.operators.numbering import number_rows
from shelfcast.queries import demand, files, seasonality, shapes
from tests.support import assert_same_rows, setting


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_generated_method_size(spark, query, data_dir) -> int:
    """Return the size in bytes of the query's largest generated method.

    The JVM interprets methods over 8,000 bytes instead of JIT-compiling them.
    """
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        stages = query(spark, data_dir)._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    keys = ["hot", None, *map(str, range(0, 600, 2))]
    rows = [(key, f"label {key}") for key in keys]
    return spark.createDataFrame(rows, "key STRING, label STRING")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(
    facts, labels, no_broadcast, how, match_nulls
):
    join_condition = (
        facts.key.eqNullSafe(labels.key) if match_nulls else facts.key == labels.key
    )
    expected_df = facts.join(labels, join_condition, how).drop(labels.key)
    assert_same_rows(
        Lookup.of(labels, ["key"], match_nulls).attach(facts, how), expected_df
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, facts, labels, no_broadcast
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = (
            Lookup.of(labels, ["key"])
            .attach(facts)
            .withColumn("task", spark_partition_id())
        )
        assert joined_df.filter("key = 'hot'").select("task").distinct().count() > 1


def test_large_lookup_skips_salting_without_hot_keys(facts, labels, no_broadcast):
    unskewed_df = facts.filter("key != 'hot'")
    joined_df = Lookup.of(labels, ["key"]).attach(unskewed_df)
    assert "_salt" not in get_executed_plan(joined_df)
    assert_same_rows(
        joined_df, unskewed_df.join(labels, "key", "left").select(*joined_df.columns)
    )


def test_small_lookup_does_not_shuffle_fact_table(facts, labels):
    assert "hashpartitioning" not in get_executed_plan(
        Lookup.of(labels, ["key"]).attach(facts)
    )


def test_lookup_size_includes_string_bytes(spark):
    df = spark.range(10).selectExpr("id", "repeat('я', 1000) AS text")
    assert Lookup.of(df, ["id"]).size_bytes > 20_000


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id * 7919 % 400000 AS value", "md5(string(id)) AS pad"
    )
    numbered = number_rows(df, ["value"], start=5)
    assert numbered.rows.rdd.getNumPartitions() > 1
    assert (
        numbered.row_count
        == numbered.rows.filter("position = value + 5").count()
        == 400_000
    )


def test_order_lines_are_aggregated_before_partitioning_by_product(spark, sample_dir):
    plan = get_executed_plan(demand.prepare_daily_demand(spark, sample_dir))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == ["art", "art, date"]
    assert "partial_sum" in plan


def test_sku_nearest_category_avoids_extra_shuffle_for_small_catalogue(
    spark, sample_dir
):
    assert not re.search(
        "CoGroup|Window|Join",
        get_executed_plan(shapes.sku_nearest_category(spark, sample_dir)),
    )


def test_forecast_preview_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        files.forecast_preview(spark, sample_dir)
    )


def test_seasonal_correction_shuffles_forecast_once(spark, sample_dir):
    plan = get_executed_plan(seasonality.seasonal_correction_impact(spark, sample_dir))
    assert plan.count("hashpartitioning(art") == 1


def test_delivered_forecast_job_stages_gzip_inputs_and_writes_uncompressed_csv(
    spark, odd_dir
):
    output_files = seasonality.correct_delivered_forecast_job(
        spark, odd_dir
    ).inputFiles()
    assert all(name.endswith(".csv") for name in output_files)
    run_dir = Path(urlsplit(output_files[0]).path).parent.parent
    for name in ("forecast", "history"):
        headers = {
            gzip.decompress(p.read_bytes()).split()[0]
            for p in run_dir.glob(f"{name}/part*")
        }
        assert len(headers) == 1 and b"category" in headers.pop().split(b",")
