"""Upserts into a plain Parquet folder, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmill.operators.grouping import latest_by
from wardmill.operators.joins import semi_join
from wardmill.sources import storage

LOADS_PER_MERGE = 8

# Maximum rows per Parquet page. Files are sorted by key, so key filters can skip whole pages.
_PAGE_ROWS = 512

# Maximum number of lookup keys to push down to the scan. Above this, only partition pruning applies.
_MAX_PUSHED_KEYS = 200


def partition_by_period(date_col: str, period: str = "month") -> str:
    """Build a ``KeyedTable.partition`` expression for the day, week, month or year of a date column."""
    return (
        f"unix_date({date_col})"
        if period == "day"
        else f"unix_date(trunc({date_col}, '{period}'))"
    )


def partition_by_bucket(column: str, buckets: int) -> str:
    """Build a ``KeyedTable.partition`` expression that hashes a column into the given number of buckets."""
    return f"pmod(hash({column}), {buckets})"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per ``key``.

    Each upsert (a load) writes only its own rows to a new subfolder, and readers keep the latest row per key.
    Loads are atomic and idempotent: a subfolder becomes visible only once Spark marks it complete, and
    repeating a load has no effect. Concurrent writers are not supported.

    If ``version`` is set, a row is replaced only by one with a higher value in that column, regardless of
    load order. Otherwise the latest load wins, and keys must be unique within each load.

    ``partition`` is an integer SQL expression over the first key column, used to partition each load.
    It should have at most a few thousand distinct values.
    """

    folder: str
    schema: str
    key: Sequence[str]
    version: str | None = None
    partition: str | None = None
    _written: dict[str, storage.ManagedParquetFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan."""
        return self._newest_rows(spark, self._live_spans(spark))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, a scan of one or more leading key columns.

        Partitions and pages without matches are skipped, so the cost does not scale with the table size.
        """
        spark = keys_df.sparkSession
        predicate = F.lit(True)
        lookup_df = (
            keys_df.withColumn("_part", F.expr(self.partition))
            if self.partition
            else keys_df
        )
        pushdown_values = lookup_df.distinct().limit(_MAX_PUSHED_KEYS + 1).toArrow()
        if pushdown_values.num_rows > _MAX_PUSHED_KEYS:
            pushdown_values = (
                lookup_df.select("_part").distinct().toArrow()
                if self.partition
                else pushdown_values.select([])
            )
        for name, values in pushdown_values.to_pydict().items():
            predicate &= F.col(name).isin(set(values))
        return semi_join(
            self._newest_rows(spark, self._live_spans(spark), predicate),
            keys_df,
            keys_df.columns,
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert new keys, replace the stored rows that ``df`` supersedes, and return a scan of this load.

        Subfolders written by this instance are deleted ``LOADS_PER_MERGE`` loads after they are compacted,
        which gives in-flight readers time to finish.
        """
        spark = df.sparkSession
        load_id = 1 + max((last_load for _, last_load in self._spans(spark)), default=0)
        self._write(
            latest_by(df, self.key, self.version) if self.version else df,
            load_id,
            load_id,
        )

        # Tiered compaction: merging the last 8, 64, 512... loads keeps reads fast and write amplification low.
        loads_to_compact = 1
        while load_id % (loads_to_compact * LOADS_PER_MERGE) == 0:
            loads_to_compact *= LOADS_PER_MERGE
        if loads_to_compact > 1:
            for path in self._written.keys() & self.superseded(spark):
                self._written.pop(path).remove()
            first_load = load_id - loads_to_compact + 1
            recent_spans = [
                span for span in self._live_spans(spark) if span[0] >= first_load
            ]
            self._write(self._newest_rows(spark, recent_spans), first_load, load_id)
        return self._newest_rows(spark, [(load_id, load_id)])

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the subfolders that new readers no longer need. Those from earlier runs are left to a retention job."""
        live_spans = self._live_spans(spark)
        latest_load = live_spans[-1][1] if live_spans else 0
        return [
            self._path(*span)
            for span in self._spans(spark)
            if span not in live_spans and span[1] <= latest_load
        ]

    def _path(self, first_load: int, last_load: int) -> str:
        return f"{self.folder}/loads-{first_load:09d}-{last_load:09d}"

    def _write(self, df: DataFrame, first_load: int, last_load: int) -> None:
        output_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "_load", F.lit(last_load).cast("bigint")
        )
        partition_cols = ["_part"] if self.partition else []
        if self.partition:
            output_df = output_df.withColumn("_part", F.expr(self.partition)).hint(
                "rebalance", "_part"
            )
        writer = output_df.sortWithinPartitions(
            *partition_cols, *self.key
        ).write.partitionBy(partition_cols)
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        path = self._path(first_load, last_load)
        self._written[path] = storage.ManagedParquetFolder(
            df.sparkSession, writer, path
        )

    def _spans(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return each subfolder's first and last load ID, sorted so that a span precedes those it covers."""
        bounds = (
            path.split("-")[-2:]
            for path in storage.glob(spark, f"{self.folder}/loads-*")
        )
        return sorted(
            ((int(first_load), int(last_load)) for first_load, last_load in bounds),
            key=lambda span: (span[0], -span[1]),
        )

    def _live_spans(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return the committed spans that have not been compacted into a wider one."""
        live_spans = []
        for first_load, last_load in self._spans(spark):
            is_covered = live_spans and last_load <= live_spans[-1][1]
            if (
                not is_covered
                and storage.get_completion_time(
                    spark, self._path(first_load, last_load)
                )
                is not None
            ):
                live_spans.append((first_load, last_load))
        return live_spans

    def _newest_rows(
        self,
        spark: SparkSession,
        spans: list[tuple[int, int]],
        predicate: Column | str = "true",
    ) -> DataFrame:
        if not spans:
            return spark.createDataFrame([], self.schema).limit(0)
        reader = spark.read.schema(f"{self.schema}, _load bigint, _part int")
        df = reduce(
            DataFrame.union, (reader.parquet(self._path(*span)) for span in spans)
        )
        df = df.filter(predicate).drop("_part")
        if len(spans) > 1:
            recency = (
                F.struct(self.version, -F.col("_load"))
                if self.version
                else F.col("_load")
            )
            df = latest_by(df, self.key, recency)
        return df.drop("_load")
