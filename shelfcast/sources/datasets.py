"""Read datasets from a data directory, each a file or directory named ``<dataset>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfcast.session import set_conf_if_missing, task_count
from shelfcast.sources.paths import StoragePath

# Maximum input size of a micro-batch, which bounds the work of any single streaming task.
BYTES_PER_BATCH = 8 * 2**30

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that, unlike Spark's default, includes files with old timestamps."""
    # Spark would otherwise launch one task per new file just to look up its size.
    set_conf_if_missing(spark, _LISTING_PARALLELISM_KEY, task_count(spark))
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    if StoragePath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match the file with a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return file_stream_reader(spark).schema(schema).parquet(path)
