"""Distribution, outlier and time series queries on the raw readings. Table: vibration_readings."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs.sensors import export_sorted, store_fences
from wardmill.operators.distributions import density, histogram
from wardmill.operators.quantiles import (
    approx_quantiles,
    box_summary,
    outlier_counts,
    quantiles,
)
from wardmill.plans import vibration
from wardmill.plans.vibration import SERIES_KEY, VALUE_COLUMN
from wardmill.sources.tables import read_table, stream_table
from wardmill.sources.workspace import new_work_path
from wardmill.streaming import vibration as streams


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vibration_readings")


def _read_channel_values(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    return vibration.channel_values(_read_readings(spark, data_dir), *kept)


def channel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles per machine and channel."""
    return quantiles(
        _read_channel_values(spark, data_dir, "machine_id"), VALUE_COLUMN, SERIES_KEY
    )


def approx_channel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per machine and channel in a single pass."""
    return approx_quantiles(
        _read_channel_values(spark, data_dir, "machine_id"), VALUE_COLUMN, SERIES_KEY
    )


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per channel using IQR fences from approximate quartiles."""
    report_df = outlier_counts(
        _read_channel_values(spark, data_dir), VALUE_COLUMN, ["channel"], exact=False
    )
    return report_df.select("channel", "n_values", "q1", "q3", "n_outliers")


def channel_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per channel."""
    return box_summary(_read_channel_values(spark, data_dir), VALUE_COLUMN, ["channel"])


def channel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins per channel."""
    return histogram(_read_channel_values(spark, data_dir), VALUE_COLUMN, ["channel"])


def channel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each channel's Gaussian kernel density estimate at 100 points."""
    return density(_read_channel_values(spark, data_dir), VALUE_COLUMN, ["channel"])


def approx_channel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``channel_density`` from finely binned values, with error within 1% of the peak density."""
    return density(
        _read_channel_values(spark, data_dir), VALUE_COLUMN, ["channel"], exact=False
    )


def vibration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's outliers with their row index within the series."""
    return vibration.find_outliers(_read_readings(spark, data_dir))


def vibration_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and outlier counts per milling mode and channel. Also reads milling_modes."""
    return vibration.outliers_by_mode(
        _read_readings(spark, data_dir), read_table(spark, data_dir, "milling_modes")
    )


def forward_fill_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill all four channels for readings with a non-null timestamp."""
    return vibration.fill_channels(_read_readings(spark, data_dir))


def vibration_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each machine's feeds to every 100th reading for display."""
    return vibration.downsample(_read_readings(spark, data_dir), every=100)


def vibration_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings to CSV sorted by timestamp and return each reading's row index."""
    exported_df = export_sorted(
        spark, _read_readings(spark, data_dir), new_work_path(spark, "export")
    )
    return exported_df.select("row_index", "reading_id", "ts")


def stream_vibration_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the final count, mean, min and max per machine, channel and minute."""
    readings_stream = stream_table(spark, data_dir, "vibration_readings")
    return streams.minute_stats(
        readings_stream, new_work_path(spark, "stream")
    ).result()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier alerts for the streamed readings, using IQR fences computed from the full table."""
    fences_path = new_work_path(spark, "fences")
    store_fences(spark, _read_readings(spark, data_dir), fences_path)
    readings_stream = stream_table(spark, data_dir, "vibration_readings")
    return streams.outlier_alerts(
        readings_stream, fences_path, new_work_path(spark, "stream")
    ).result()
