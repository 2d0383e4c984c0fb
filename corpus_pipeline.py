"""From raw documents to a plan of training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
See the operators in ``shelfcast.llm`` for how null, empty and duplicate rows are handled; empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.line_dedup import strip_common_lines
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.sequence_packing import pack_documents
from shelfcast.llm.tokens import Tokenizer
from shelfcast.llm.toxicity import ToxicityModel, drop_toxic
from shelfcast.session import build_session
from shelfcast.sources.datasets import read_dataset
from shelfcast.workspace import RunFolder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_dataset(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Keep all rows; update ``n_chars`` if present."""
    cleaned_docs = strip_common_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_docs
    return cleaned_docs.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, mixing sources within each sequence."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in order, each reading the previous stage's Parquet output.

    If ``work_dir`` is set, stage outputs are persisted there so an interrupted run can resume.
    """
    run_folder = RunFolder(spark, work_dir)
    run_folder.claim({"data": sf_dir})
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run_folder.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packing plan")
    parser.add_argument(
        "--work-dir", help="folder that keeps the output of every stage"
    )
    given = parser.parse_args()
    run(build_session(), given.data, given.work_dir).write.parquet(given.output)
