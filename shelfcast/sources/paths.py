"""Path operations that Spark has no API for, on any Hadoop-compatible file system."""

from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class StoragePath:
    """A fully qualified path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._made_here = False

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, in the form Spark reports for input files."""
        return self._path.toUri().toString()

    def for_executors(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path for use in Python tasks on executors."""
        uri_parts = urlsplit(self.uri)
        scheme = uri_parts.scheme.replace("s3a", "s3")
        return FileSystem.from_uri(uri_parts._replace(scheme=scheme).geturl())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def overlaps(self, other: "StoragePath") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_prefix = f"{str(self).rstrip('/')}/"
        other_prefix = f"{str(other).rstrip('/')}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".partial")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def make_folder(self) -> None:
        """Create the directory, which must not exist, and allow this instance to delete it."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._made_here = True

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove_own_folder(self) -> None:
        """Delete the directory created by ``make_folder``."""
        if not self._made_here:
            raise PermissionError(f"{self} was not created by this run")
        self._files.delete(self._path, True)
