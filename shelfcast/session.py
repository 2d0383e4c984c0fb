"""SparkSession builders tuned for this library, which also works with any other session."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for wide rows exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Folds, blocks and batches repeat the same query plans, so avoid recompiling their code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName("shelfcast").config(map=conf).getOrCreate()


def build_local_session(cores: int = 8, memory: str = "12g") -> SparkSession:
    """Build a local session tuned to use all cores on inputs of a few megabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage.

    Adaptive query execution sizes stages by input bytes, which would leave cores idle here.
    """
    sc = spark.sparkContext
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def set_conf_if_missing(spark: SparkSession, key: str, value: str | int) -> bool:
    """Set a config key unless the session already has it. Return whether it was added."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    return is_unset


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``defaults`` with ``set_conf_if_missing`` for jobs started within this context."""
    added_keys = [
        key for key, value in defaults.items() if set_conf_if_missing(spark, key, value)
    ]
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
