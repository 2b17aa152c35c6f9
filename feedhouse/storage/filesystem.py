"""File system operations missing from the DataFrame API, for any file system that Spark is configured to use."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Writer options that skip the _SUCCESS marker, for output whose completeness is tracked elsewhere.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Location:
    """A file or directory at any path that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path.suffix(f"/{pattern}")) or []

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.uri}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if not self._system.exists(parent := target._path.getParent()):
            self._system.mkdirs(parent)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class ManagedFolder(Location):
    """A directory created by this run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


@contextmanager
def one_listing_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at the core count, unless the session already configures it.

    By default Spark launches one task per path, which for many small files takes longer than reading them.
    """
    is_default = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
    if is_default:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_default:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def load_folders(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Call ``reader.load(paths)`` with capped listing parallelism, for paths that may have many subdirectories."""
    with one_listing_task_per_core(spark):
        return reader.load(paths)
