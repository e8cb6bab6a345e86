"""Exploratory analysis of raw vibration readings: distributions, outliers and downsampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.dates import floor_time
from wardmill.functions.numbers import finite
from wardmill.operators.distributions import melt_finite
from wardmill.operators.ordered import forward_fill, select_rows_by_index
from wardmill.operators.quantiles import (
    iqr_outliers,
    outlier_counts,
    quantiles,
    with_fences,
)
from wardmill.operators.time_joins import HistoryTable, asof_join

CHANNELS = {"a": "value_a", "b": "value_b", "c": "value_c", "d": "value_d"}
SERIES_KEY = ("machine_id", "channel")
VALUE_COLUMN = "reading_value"


def channel_values(readings: DataFrame, *kept: str) -> DataFrame:
    """Unpivot to one row per finite value, with the ``kept`` columns, ``channel`` and ``reading_value``."""
    channel_columns = {
        channel: column
        for channel, column in CHANNELS.items()
        if column in readings.columns
    }
    return melt_finite(readings, kept, channel_columns, "channel", VALUE_COLUMN)


def outlier_report(values: DataFrame) -> DataFrame:
    """Compute quartiles, IQR fences and outlier counts per channel from ``channel_values`` output."""
    report = outlier_counts(values, VALUE_COLUMN, ["channel"])
    return report.select(
        "channel", "n_values", "q1", "q3", "lower_fence", "upper_fence", "n_outliers"
    )


def machine_fences(readings: DataFrame) -> DataFrame:
    """Compute the IQR outlier fences per machine and channel."""
    fences = with_fences(
        quantiles(channel_values(readings, "machine_id"), VALUE_COLUMN, SERIES_KEY)
    )
    return fences.select(*SERIES_KEY, "lower_fence", "upper_fence")


def find_outliers(readings: DataFrame) -> DataFrame:
    """Return outliers per machine and channel with their row index in the series (null timestamps last)."""
    values = channel_values(readings, "machine_id", "ts", "reading_id")
    outliers = iqr_outliers(
        values, VALUE_COLUMN, SERIES_KEY, order=[F.isnull("ts"), "ts", "reading_id"]
    )
    return outliers.select(*SERIES_KEY, "row_index", "reading_id", VALUE_COLUMN)


def outliers_by_mode(readings: DataFrame, modes: DataFrame) -> DataFrame:
    """Compute quartiles and outlier counts per active mode and channel, since each mode has its own baseline."""
    timestamped = readings.filter(F.col("ts").isNotNull()).drop("feed")
    mode_history = HistoryTable(modes.drop("programme"), "debut_prog_mode", "change_id")
    with_mode = asof_join(
        timestamped, "ts", "reading_id", [mode_history], ["machine_id"]
    )
    report = outlier_counts(
        channel_values(with_mode, "mill_mode"), VALUE_COLUMN, ["mill_mode", "channel"]
    )
    return report.select("mill_mode", "channel", "n_values", "q1", "q3", "n_outliers")


def fill_channels(readings: DataFrame) -> DataFrame:
    """Forward-fill all four channels of timestamped readings with each machine's last finite value."""
    values = [finite(name).alias(name) for name in CHANNELS.values()]
    timestamped = readings.filter(F.col("ts").isNotNull()).select(
        "reading_id", "machine_id", "ts", *values
    )
    return forward_fill(
        timestamped, list(CHANNELS.values()), ["ts", "reading_id"], ["machine_id"]
    )


def downsample(
    readings: DataFrame,
    every: int | None = None,
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Select every n-th timestamped reading per machine and feed, or those at the given positions."""
    timestamped = readings.filter(F.col("ts").isNotNull()).select(
        "machine_id", "feed", "reading_id", "ts"
    )
    sampled = select_rows_by_index(
        timestamped,
        ["ts", "reading_id"],
        ["machine_id", "feed"],
        every=every,
        positions=positions,
    )
    return sampled.select("machine_id", "feed", "row_index", "reading_id", "ts")


def minute_stats(readings: DataFrame) -> DataFrame:
    """Compute count, mean, min and max per machine, channel and minute for a batch or streaming DataFrame."""
    with_minute = readings.filter(F.col("ts").isNotNull()).withColumn(
        "minute_start", floor_time("ts", "minute")
    )
    return (
        channel_values(with_minute, "machine_id", "minute_start")
        .groupBy(*SERIES_KEY, "minute_start")
        .agg(
            F.count("*").alias("n_values"),
            F.avg(VALUE_COLUMN).alias("mean_value"),
            F.min(VALUE_COLUMN).alias("min_value"),
            F.max(VALUE_COLUMN).alias("max_value"),
        )
    )
