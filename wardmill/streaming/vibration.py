"""Live monitoring of the vibration feeds. Late data is never dropped."""

from pyspark.sql import DataFrame

from wardmill.operators.quantiles import select_outliers
from wardmill.plans import vibration
from wardmill.sources.keyed_table import KeyedTable
from wardmill.sources.storage import require_sources
from wardmill.streaming.runner import LiveTable, append_batches, upsert_rows

_MINUTES_SCHEMA = (
    "machine_id bigint, channel string, minute_start timestamp_ntz, "
    "n_values bigint, mean_value double, min_value double, max_value double"
)
_FENCES_SCHEMA = (
    "machine_id bigint, channel string, lower_fence double, upper_fence double"
)
_ALERTS_SCHEMA = "reading_id bigint, channel string, machine_id bigint, reading_value double, side string"


def minute_stats(
    readings: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain count, mean, min and max per machine, channel and minute. Late rows update their original window."""
    table = KeyedTable(
        f"{folder}/table", _MINUTES_SCHEMA, ["minute_start", *vibration.SERIES_KEY]
    )
    return upsert_rows(vibration.minute_stats(readings), table, folder, interval)


def outlier_alerts(
    readings: DataFrame, fences: str, folder: str, interval: str | None = None
) -> LiveTable:
    """Append an alert for each incoming value at or beyond its machine's stored outlier fences.

    The fences are reloaded for every micro-batch and joined with the same skew handling for high-volume
    machines as in a batch job.
    """
    require_sources(readings.sparkSession, fences)

    def detect_outliers(batch_df: DataFrame) -> DataFrame:
        fences_df = batch_df.sparkSession.read.schema(_FENCES_SCHEMA).parquet(fences)
        values_df = vibration.channel_values(batch_df, "reading_id", "machine_id")
        return select_outliers(
            values_df, fences_df, vibration.VALUE_COLUMN, vibration.SERIES_KEY
        )

    return append_batches(
        readings.drop("feed", "ts"), detect_outliers, _ALERTS_SCHEMA, folder, interval
    )
