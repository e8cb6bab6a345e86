"""Start streaming queries that store their checkpoint and output in a single job folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardmill.sources.keyed_table import KeyedTable
from wardmill.sources.storage import exists, get_completion_time, safe_overwrite_writer
from wardmill.sources.workspace import work_scope

# These jobs accept arbitrarily late data, so their state never expires and must be kept off the heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def append_rows(
    stream_df: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append the stream to ``<folder>/table`` with exactly-once semantics.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes all
    available data and stops. Restarting with the same folder resumes from the checkpoint.
    """
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    query = _start_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        interval,
    )
    return LiveTable(query, lambda: spark.read.schema(stream_df.schema).parquet(path))


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Apply a batch ``transform`` to each micro-batch and append the result, as in ``append_rows``.

    Each batch is written to its own subfolder, which is never rewritten once complete.
    """
    spark = stream_df.sparkSession
    path = f"{folder}/table"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{path}/batch_id={batch_id}"
        if get_completion_time(batch_df.sparkSession, batch_path) is None:
            with work_scope(batch_df.sparkSession):
                safe_overwrite_writer(transform(batch_df), batch_path).parquet(
                    batch_path
                )

    def read() -> DataFrame:
        if not exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).drop("batch_id")

    return LiveTable(
        _start_query(
            spark, stream_df.writeStream.foreachBatch(append_batch), folder, interval
        ),
        read,
    )


def upsert_rows(
    stream_df: DataFrame,
    table: KeyedTable,
    folder: str,
    interval: str | None = None,
    compute_updates: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> LiveTable:
    """Apply ``compute_updates`` to each micro-batch and upsert the result into ``table``.

    Spark may replay a batch after a restart, which is safe because upserts are idempotent.
    See ``append_rows`` for ``interval``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope(batch_df.sparkSession):
            table.upsert(compute_updates(batch_df, batch_id))

    spark = stream_df.sparkSession
    query = _start_query(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        interval,
    )
    return LiveTable(query, lambda: table.read(spark))
