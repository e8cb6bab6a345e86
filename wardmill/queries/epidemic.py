"""Epidemic totals and regional time series queries. Tables: epidemic_patients, epidemic_incidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.functions.numbers import bin_index
from wardmill.jobs import epidemic as jobs
from wardmill.plans import epidemic
from wardmill.sources.csv import SEMICOLON_DIALECT, write_csv, write_csv_concurrently
from wardmill.sources.tables import read_table, stream_table
from wardmill.sources.workspace import new_work_path, work_scope
from wardmill.streaming import epidemic as streams

BACKFILL_LOADS = 3


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemic_patients")


def _read_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemic_incidence")


def epidemic_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national patient totals per day, reading and writing CSV."""
    target_path = new_work_path(spark, "totals")
    with work_scope(spark):
        source_path = new_work_path(spark, "patients")
        write_csv(_read_patients(spark, data_dir), source_path, SEMICOLON_DIALECT)
        return jobs.save_daily_totals(spark, source_path, target_path)


def epidemic_named_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join region names to the daily regional patient counts, reading and writing CSV."""
    target_path = new_work_path(spark, "regions")
    with work_scope(spark):
        patients_path = new_work_path(spark, "patients")
        incidence_path = new_work_path(spark, "incidence")
        write_csv_concurrently(
            {
                patients_path: _read_patients(spark, data_dir),
                incidence_path: _read_incidence(spark, data_dir),
            },
            SEMICOLON_DIALECT,
        )
        return jobs.save_named_regions(
            spark,
            patients_path,
            incidence_path,
            target_path,
            SEMICOLON_DIALECT.encoding,
        )


def incidence_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the incidence table through semicolon-separated ISO-8859-1 CSV."""
    source_path = new_work_path(spark, "incidence")
    write_csv(_read_incidence(spark, data_dir), source_path, jobs.INCIDENCE_DIALECT)
    return jobs.load_incidence(spark, source_path)


def epidemic_regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily intensive-care counts per region name, with lower and upper bounds for a stacked chart."""
    return epidemic.regional_series(
        _read_patients(spark, data_dir), _read_incidence(spark, data_dir)
    )


def regional_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect daily intensive-care counts into one array per region code."""
    return epidemic.regional_arrays(_read_patients(spark, data_dir))


def epidemic_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all releases by upserting three batches of equal time span, and return the snapshot."""
    patients_df = _read_patients(spark, data_dir)
    published_day = F.unix_date("published")
    min_day, max_day = (
        F.lit(bound).cast("int")
        for bound in patients_df.agg(F.min(published_day), F.max(published_day)).first()
    )
    snapshot = jobs.snapshot_table(new_work_path(spark, "snapshot"))
    for batch_index in range(BACKFILL_LOADS):
        snapshot.upsert(
            patients_df.filter(
                bin_index(published_day, min_day, max_day, BACKFILL_LOADS)
                == batch_index
            )
        )
    return snapshot.read(spark)


def stream_epidemic_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the final national totals per day."""
    patients_stream = stream_table(spark, data_dir, "epidemic_patients")
    return streams.daily_totals(
        patients_stream, new_work_path(spark, "stream")
    ).result()
