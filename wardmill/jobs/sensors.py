"""The three CSV-to-CSV sensor pipeline stages and other jobs for feed files.

Stage outputs contain forward-filled readings or one-hot columns, so uncompressed they are many times larger
than the raw readings. Use ``compress`` for large feeds. Every stage reads both uncompressed and gzipped files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmill.jobs.scope import job
from wardmill.operators.grouping import sum_by
from wardmill.operators.ordered import with_row_index
from wardmill.operators.rows import union_tables, project
from wardmill.plans import sensors, vibration
from wardmill.sources.csv import (
    COMMA_DIALECT,
    Dialect,
    read_csv_by_header,
    read_csv_typed,
    write_csv,
    write_csv_concurrently,
)
from wardmill.sources.files import list_files, parent_folder
from wardmill.sources.storage import exists, get_completion_time, glob, require_sources
from wardmill.sources.tables import SCHEMAS, write_parquet
from wardmill.sources.workspace import materialize, materialize_concurrently

# Source file names and their schemas, in ``Feeds`` field order. Columns are matched by position.
FEED_FILES = {
    "vibration_axis_A_axis_B.csv": (
        "reading_id bigint, machine_id bigint, date_ab timestamp_ntz, value_a double, value_b double"
    ),
    "vibration_axis_C.csv": "reading_id bigint, machine_id bigint, date_c timestamp_ntz, value_c double",
    "vibration_axis_D.csv": "reading_id bigint, machine_id bigint, date_d timestamp_ntz, value_d double",
    "milling_modes.csv": SCHEMAS["milling_modes"],
}
STAGES = ("consolidate", "clean", "feature")

CONSOLIDATED_SCHEMA = (
    "reading_id bigint, machine_id bigint, date_ab timestamp_ntz, value_a double, value_b double, "
    "date_d timestamp_ntz, value_d double, debut_prog_mode timestamp_ntz, programme string, mill_mode string, "
    "date_c timestamp_ntz, value_c double"
)


def feed_sources(folder: str) -> list[str]:
    """Return the paths of the A/B, C and D feeds and the mode log under ``folder``."""
    return [f"{folder}/{name}" for name in FEED_FILES]


def write_feeds(feeds: sensors.Feeds, folder: str, compress: bool = False) -> list[str]:
    """Write the feeds to ``folder`` as CSV, gzipped if ``compress`` is set, and return their paths."""
    write_csv_concurrently(
        dict(zip(feed_sources(folder), feeds)), Dialect(compress=compress)
    )
    return feed_sources(folder)


def _read_feeds(
    spark: SparkSession,
    sources: list[str],
    single_machine: bool,
    dialect: Dialect = COMMA_DIALECT,
) -> list[DataFrame]:
    def read_feed(source: str, schema: StructType) -> DataFrame:
        if not single_machine:
            return read_csv_typed(spark, source, schema, dialect)
        df = read_csv_typed(spark, source, schema[2:], dialect)
        return df.select(
            F.monotonically_increasing_id(), F.lit(0).cast("bigint"), "*"
        ).toDF(*schema.names)

    require_sources(spark, *sources)
    return [
        read_feed(source, StructType.fromDDL(schema))
        for source, schema in zip(sources, FEED_FILES.values())
    ]


@job
def consolidate(
    spark: SparkSession,
    ab: str,
    c: str,
    d: str,
    modes: str,
    target: str,
    exact: bool = False,
    single_machine: bool = False,
    splittable: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Align the three vibration feeds and the mode log into one table.

    ``exact`` joins on equal timestamps instead of forward-filling. ``single_machine`` reads files with only a
    timestamp and values, generating IDs from row order. Set ``splittable`` only if no field in the mode log
    contains a newline; it lets Spark split a large file across tasks. ``compress`` gzips the output.
    """
    feed_dfs = _read_feeds(
        spark, [ab, c, d, modes], single_machine, Dialect(line_breaks=not splittable)
    )
    # Alignment counts and samples its input. Materialize as Parquet so those scans are cheap and CSV is parsed once.
    feeds = sensors.Feeds(*materialize_concurrently(feed_dfs))
    aligned_df = (sensors.consolidate_exact if exact else sensors.consolidate)(feeds)
    return write_csv(aligned_df, target, Dialect(compress=compress))


@job
def clean(
    spark: SparkSession, source: str, target: str, compress: bool = False
) -> DataFrame:
    """Drop consolidated rows that have missing values.

    ``compress`` gzips the output.
    """
    consolidated_df = read_csv_typed(spark, source, CONSOLIDATED_SCHEMA)
    return write_csv(sensors.clean(consolidated_df), target, Dialect(compress=compress))


@job
def features(
    spark: SparkSession, source: str, target: str, compress: bool = False
) -> DataFrame:
    """Build features from cleaned rows: standardized channels and one-hot encoded programme/mode combinations.

    ``compress`` gzips the output.
    """
    clean_df = materialize(read_csv_typed(spark, source, CONSOLIDATED_SCHEMA))
    return write_csv(
        sensors.build_features(clean_df), target, Dialect(compress=compress)
    )


def _get_last_completed_stage(spark: SparkSession, folder: str) -> int:
    """Return the 1-based number of the last stage with valid output, or 0 if there is none.

    Stops at the first output that is incomplete or stale (older than an earlier stage's, so from a previous run).
    """
    last_completed, last_completed_at = 0, 0
    for stage_number, stage in enumerate(STAGES, start=1):
        if not exists(spark, f"{folder}/{stage}"):
            continue
        completed_at = get_completion_time(spark, f"{folder}/{stage}")
        if completed_at is None or completed_at < last_completed_at:
            break
        last_completed = stage_number
        last_completed_at = completed_at
    return last_completed


def run_stages(
    spark: SparkSession,
    folder: str,
    resume: bool = False,
    single_machine: bool = False,
    splittable: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Run the consolidation, cleaning and feature stages in one directory and summarize each stage's output.

    ``resume`` continues from the output of the last completed stage. ``compress`` gzips the output of
    every stage.
    """
    consolidated_path, clean_path, features_path = (
        f"{folder}/{stage}" for stage in STAGES
    )
    read_options = {"single_machine": single_machine, "splittable": splittable}
    steps = [
        lambda: consolidate(
            spark,
            *feed_sources(folder),
            consolidated_path,
            **read_options,
            compress=compress,
        ),
        lambda: clean(spark, consolidated_path, clean_path, compress),
        lambda: features(spark, clean_path, features_path, compress),
    ]
    for step in steps[_get_last_completed_stage(spark, folder) if resume else 0 :]:
        step()

    def summarize(stage: str) -> DataFrame:
        df = read_csv_by_header(
            spark, f"{folder}/{stage}", "machine_id bigint, date_ab timestamp_ntz"
        )
        return sensors.stage_summary(df).select(F.lit(stage).alias("stage"), "*")

    return union_tables(
        *(
            summarize(stage)
            for stage in STAGES
            if get_completion_time(spark, f"{folder}/{stage}")
        )
    )


def outlier_report(
    spark: SparkSession, ab: str, c: str, d: str, single_machine: bool = False
) -> DataFrame:
    """Report exact quartiles, IQR fences and outlier counts for each channel of the three feed files."""
    feed_dfs = _read_feeds(spark, [ab, c, d], single_machine)
    return vibration.outlier_report(
        union_tables(*map(vibration.channel_values, feed_dfs))
    )


@job
def store_fences(spark: SparkSession, readings: DataFrame, target: str) -> DataFrame:
    """Compute per-machine outlier fences from historical readings and save them as Parquet for streaming alerts."""
    return write_parquet(vibration.machine_fences(readings), target)


@job
def export_sorted(spark: SparkSession, readings: DataFrame, target: str) -> DataFrame:
    """Export readings in timestamp order with a leading, contiguous ``row_index``. File names follow that order."""
    indexed_df = with_row_index(readings, ["ts", "reading_id"])
    return write_csv(indexed_df.select("row_index", *readings.columns), target)


def feed_manifest(spark: SparkSession, prefix: str, target: str) -> DataFrame:
    """Save a manifest of the CSV files under a prefix and summarize each feed directory that has rows."""
    manifest_df = write_csv(list_files(spark, prefix, "*.csv"), target)
    feed_dirs = [
        folder
        for folder in glob(spark, f"{prefix}/*")
        if exists(spark, f"{folder}/*.csv")
    ]

    def read_row_markers(folder: str) -> DataFrame:
        df = spark.read.options(**COMMA_DIALECT.read_options()).csv(
            folder, pathGlobFilter="*.csv"
        )
        return project(df, feed=F.lit(folder.rpartition("/")[2]), record=F.lit(1))

    files_df = project(
        manifest_df, "length", feed=parent_folder(F.col("path")), file=F.lit(1)
    )
    combined_df = union_tables(
        files_df.withColumn("record", F.lit(0)), *map(read_row_markers, feed_dirs)
    )
    return sum_by(
        combined_df, ["feed"], n_files="file", n_bytes="length", n_rows="record"
    ).filter(F.col("n_rows") > 0)
