"""Tests for the reports and the corpus pipeline on sample, edge-case and empty datasets."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from shelfcast.llm.permutation_index import PermutationIndex
from shelfcast.session import create_small_df
from shelfcast.sources.datasets import dataset_path, read_dataset
from tests.llm import test_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, stop_after, collect_sorted_tuples

PER_DOCUMENT_QUERIES = [
    queries.common_line_report,
    queries.near_duplicate_report,
    queries.secret_report,
    queries.packing_plan,
    queries.language_report,
    queries.toxicity_report,
    queries.personal_data_report,
    queries.contamination_report,
]
PASSAGE = generate_text(7000, 30)
BOILERPLATE = generate_text(7001, 55)
TEXTS = [
    *map(test_toxicity.text_of, range(200)),
    *(f"{generate_text(8000 + i)}\n{BOILERPLATE}" for i in range(10)),
    generate_text(8000),
    replace_random_words(generate_text(8001), 1, 1),
    f"{generate_text(8100)} {PASSAGE}",
    *EDGE_CASE_TEXTS,
]


def write_folder(spark, output_dir, row_limit: int | None) -> str:
    tables = {
        "documents": with_conflicting_columns(documents(spark, TEXTS)).replace(
            {"s3": None}
        ),
        "labels": create_small_df(
            spark,
            [(n, int(n % 5 == 0)) for n in range(200)],
            test_toxicity.LABELS_SCHEMA,
        ),
        "benchmark": create_small_df(
            spark, [(0, PASSAGE)], "item_id long, text string"
        ),
        "embeddings": create_small_df(
            spark, [(0, [1.0])], "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        (df if row_limit is None else df.limit(row_limit)).write.parquet(
            dataset_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("planted"), None)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("no_rows"), 0)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.common_line_report, queries_sql.KEPT_LINES),
        (queries.near_duplicate_report, queries_sql.WORD_PAIR_COMPONENTS),
    ],
    ids=["lines", "near duplicates"],
)
def test_report_matches_reference_sql(spark, sample_dir, planted_dir, query, sql):
    for data_dir in (sample_dir, planted_dir):
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_dir):
    report_df = queries.language_report(spark, sample_dir).filter("held_out")
    eval_df = report_df.join(read_dataset(spark, sample_dir, "documents"), "doc_id")
    assert eval_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.95


def test_held_out_labels_do_not_change_toxicity_scores(spark, planted_dir, tmp_path):
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = read_dataset(spark, planted_dir, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        dataset_path(tmp_path, "labels")
    )
    read_dataset(spark, planted_dir, "documents").write.parquet(
        dataset_path(tmp_path, "documents")
    )
    report_df = queries.toxicity_report(spark, planted_dir)
    assert_same_rows(queries.toxicity_report(spark, str(tmp_path)), report_df)
    eval_df = report_df.filter("held_out").join(labels_df, "doc_id")
    assert eval_df.agg(expr("avg(int(toxic = predicted))")).first()[0] >= 0.9


def test_nearest_embeddings_meet_recall_target(spark, sample_dir):
    vectors_df = read_dataset(spark, sample_dir, "embeddings")
    neighbours_df = queries.nearest_embeddings(spark, sample_dir)
    assert (
        PermutationIndex.build(vectors_df).recall(
            vectors_df.filter("vec_id % 50 = 0"), neighbours_df, 5
        )
        >= 0.9
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_report_covers_all_documents_including_edge_cases(spark, planted_dir, query):
    assert {row.doc_id for row in query(spark, planted_dir).collect()} == set(
        range(len(TEXTS))
    )


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.nearest_embeddings, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, planted_dir, tmp_path
):
    with stop_after(0, corpus_pipeline, "pack_documents"), pytest.raises(
        InterruptedError
    ):
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    with stop_after(0, corpus_pipeline, "drop_toxic"):
        plan_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path))

    docs_df = read_dataset(spark, planted_dir, "documents")
    stage_dfs = [docs_df]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(spark.read.parquet(str(next(tmp_path.glob(f"{name}_*")))))
        assert stage_dfs[-1].dtypes == docs_df.dtypes
    ids_by_stage = [set(collect_by_id(df, "doc_id")) for df in [*stage_dfs, plan_df]]
    toxic_ids, *other_dropped_ids = (
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    )

    assert set(range(0, 200, 5)) <= toxic_ids and all(
        "go away" in TEXTS[n] for n in toxic_ids if n % 5
    )
    assert other_dropped_ids == [set(), {210, 211}, {212}, set()]
    cleaned_df = stage_dfs[-1].filter("doc_id = 200").select("text", "n_chars")
    assert collect_sorted_tuples(cleaned_df) == [
        (generate_text(8000), len(generate_text(8000)))
    ]
