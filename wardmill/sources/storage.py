"""File operations on any URI that Spark can read: local paths, HDFS or an object store."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write the success marker even on clusters that disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class MissingSourceError(FileNotFoundError):
    """Raised when a job's sources do not exist or lack required columns."""


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _matches(spark: SparkSession, pattern: str):
    filesystem, path = _get_fs_and_path(spark, pattern)
    return filesystem.globStatus(path) or []


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs that match a Hadoop glob pattern, sorted by name."""
    return sorted(status.getPath().toString() for status in _matches(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a URI or glob pattern matches any file or folder."""
    return len(_matches(spark, pattern)) > 0


def require_sources(spark: SparkSession, *uris: str | None) -> None:
    """Check that all sources exist, raising a single ``MissingSourceError`` that lists any missing ones."""
    missing = [str(uri) for uri in uris if not uri or not exists(spark, uri)]
    if missing:
        raise MissingSourceError(f"Missing sources: {', '.join(missing)}")


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` contains only previous Spark output.

    Overwriting clears the whole folder, so the check prevents a mistyped target from deleting source data.
    """
    spark = df.sparkSession
    filesystem, path = _get_fs_and_path(spark, folder)
    outputs = _matches(spark, folder + "/{part-*,_SUCCESS,_temporary,__magic*,.*.crc}")
    if filesystem.isFile(path) or len(_matches(spark, f"{folder}/*")) > len(outputs):
        raise FileExistsError(f"{folder} holds something other than an earlier output.")
    return df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return when Spark finished writing ``folder`` in epoch milliseconds, or None if it has no success marker."""
    filesystem, marker = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        filesystem.getFileStatus(marker).getModificationTime()
        if filesystem.exists(marker)
        else None
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same file system."""
    filesystem, path = _get_fs_and_path(spark, source)
    if not filesystem.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``uri`` to."""
    filesystem, path = _get_fs_and_path(spark, uri)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> str:
    """Create a small file and return its fully qualified URI. Fails if the file already exists."""
    filesystem, path = _get_fs_and_path(spark, uri)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_uri(spark, uri)


class TempFolder:
    """A randomly named temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.uri = f"{parent.rstrip('/')}/wardmill-{uuid.uuid4().hex}"
        self._filesystem, self._path = _get_fs_and_path(spark, self.uri)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


class ManagedParquetFolder:
    """Parquet output written to a previously nonexistent path, so its writer can safely delete it."""

    def __init__(self, spark: SparkSession, writer: DataFrameWriter, uri: str):
        writer.mode("errorifexists").options(**SUCCESS_MARKER_OPTIONS).parquet(uri)
        self._filesystem, self._path = _get_fs_and_path(spark, uri)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
