"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import json
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.session import is_local_mode, temporary_defaults
from shelfcast.sources.paths import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, a completed write's shuffle files remain until the JVM garbage-collects its plan.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A stage runs one pass per this many input bytes, with a cap because each pass scans all input.
BYTES_PER_PASS = 32 * 2**20
MAX_PASSES = 4
_UNKNOWN_SIZE = 2**63 - 1

log = logging.getLogger(__name__)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` and set it as the checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on application exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new directory on shared storage that is deleted on application exit."""
    return str(_create_folder(spark, label))


def _create_folder(spark: SparkSession, label: str) -> StoragePath:
    folder = StoragePath(
        spark, f"{ensure_checkpoint_dir(spark)}/shelfcast_{unique_name(label)}"
    )
    folder.make_temporary_folder()
    return folder


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint but loses row order."""
    return _round_trip_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows"), {}
    )


@contextmanager
def temporarily_stored(
    rows: DataFrame, options: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Like ``materialize``, but take writer options and delete the files when the context exits."""
    folder = _create_folder(rows.sparkSession, "rows")
    try:
        yield _round_trip_parquet(rows, str(folder), options)
    finally:
        folder.remove_own_folder()


def _round_trip_parquet(
    rows: DataFrame, folder: str, options: Mapping[str, str]
) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _split_into_passes(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split rows by key hash. Spark pushes these filters down below any shuffle on that key."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    if (num_passes := min(ceil(known_bytes / BYTES_PER_PASS), MAX_PASSES)) <= 1:
        return [rows]
    return [
        rows.filter(pmod(xxhash64(key), lit(num_passes)) == i)
        for i in range(num_passes)
    ]


class RunFolder:
    """Persisted stage outputs that allow an interrupted job run to resume.

    Each stage attempt writes to its own directory and then writes a small commit marker. Retries
    only read committed output, so partial writes are never visible and need no cleanup. Without a
    ``path``, the outputs are deleted on application exit.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else create_scratch_folder(spark, "run")

    def child(self, name: str) -> "RunFolder":
        return RunFolder(self.spark, f"{self.path}/{name}")

    def value(self, stage: str, compute: Callable[[], Any]) -> Any:
        """Return the small, JSON-serializable result of a stage, computing it only once."""
        marker = StoragePath(self.spark, f"{self.path}/{stage}.json")
        if marker.exists():
            log.info("stage %s is already finished", stage)
            return json.loads(marker.read_text())
        result_json = json.dumps(compute(), default=str, indent=1)
        marker.write_text(result_json)
        return json.loads(result_json)

    def folder(self, stage: str, write: Callable[[str], None]) -> str:
        """Return a stage's output directory, calling ``write`` unless the stage is committed."""

        def write_stage() -> str:
            dir_name = unique_name(stage)
            write(f"{self.path}/{dir_name}")
            return dir_name

        return f"{self.path}/{self.value(stage, write_stage)}"

    def table(
        self, stage: str, compute: Callable[[], DataFrame], split_by: str | None = None
    ) -> DataFrame:
        """Return a stage's output from Parquet, computing it only once.

        Set ``split_by`` if each value of that column can be computed independently. Large inputs
        are then processed in multiple passes, with only one pass's shuffle files on disk at a time.
        """

        def write_stage() -> dict:
            dir_name, df = unique_name(stage), compute()
            for pass_df in _split_into_passes(df, split_by) if split_by else [df]:
                with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                    pass_df.write.mode("append").parquet(f"{self.path}/{dir_name}")
            return {"folder": dir_name, "schema": df.schema.jsonValue()}

        metadata = self.value(stage, write_stage)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(f"{self.path}/{metadata['folder']}")

    def claim(self, arguments: dict) -> None:
        """Record the run's arguments. Raise ``ValueError`` if resuming with different ones."""
        saved_arguments = self.value("arguments", lambda: arguments)
        if saved_arguments != json.loads(json.dumps(arguments, default=str)):
            raise ValueError(
                f"{self.path} holds a run with other arguments: {saved_arguments}"
            )
