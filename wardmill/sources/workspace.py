"""Intermediate files, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is written here outlives the loss of any executor. Each application works in a folder of its
own, which is removed when the application ends.
"""

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardmill.sources.storage import TempFolder, write_bytes

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scope_folder: ContextVar[TempFolder | None] = ContextVar("scope_folder", default=None)
_shipped_app_ids: set[str] = set()


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> TempFolder:
    root = _get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TempFolder(spark, root)
    return _application_folders[key]


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared work folder."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.uri}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate files created inside the block when it exits.

    Jobs and micro-batches run in a scope so that long-running applications do not accumulate files.
    DataFrames built inside the block must be written out before it exits.
    """
    folder = TempFolder(spark, _get_application_folder(spark).uri)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to Parquet and return a scan of the result.

    Like ``checkpoint()``, this truncates the lineage. Later reads also get column pruning and accurate size statistics.
    """
    with _shuffle_cleanup(df.sparkSession):
        return _write_and_read_back(df, new_work_path(df.sparkSession, "table"))


def materialize_concurrently(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize a few DataFrames concurrently, so that a small one does not leave the cluster idle."""
    spark = dfs[0].sparkSession
    with _shuffle_cleanup(spark), ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_write_and_read_back),
                df,
                new_work_path(spark, "table"),
            )
            for df in dfs
        ]
        return [future.result() for future in futures]


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate files it created."""
    path = new_work_path(spark, "table")
    with work_scope(spark):
        result_df = build()
        with _shuffle_cleanup(spark):
            return _write_and_read_back(result_df, path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    already_in_archive = not package_dir.is_dir()
    if already_in_archive or sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    uri = f"{_get_application_folder(spark).uri}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    sc.addPyFile(write_bytes(spark, uri, buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)
