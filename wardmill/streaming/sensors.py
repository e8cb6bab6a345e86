"""Maintain the consolidated sensor table from readings and mode changes that may arrive out of order.

A late C, D or mode row affects every A/B reading up to the next row from the same source, which may be months
later. To find those readings without scanning the full history, the job stores each source's end-of-day row
per machine-day. A machine-day is realigned only if it received new rows or its start-of-day state has just
changed, and only readings that actually changed are written.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmill.operators.rows import union_tables, filter_facets, project
from wardmill.operators.time_joins import asof_self_join
from wardmill.plans.sensors import VALUE_COLUMNS, with_nulls_for_missing
from wardmill.sources.keyed_table import (
    KeyedTable,
    partition_by_bucket,
    partition_by_period,
)
from wardmill.sources.workspace import materialize
from wardmill.streaming.runner import LiveTable, upsert_rows

# Columns that each low-frequency source contributes to an A/B reading.
_SOURCE_COLUMNS = {
    "C": ["value_c"],
    "D": ["value_d"],
    "modes": ["programme", "mill_mode"],
}

_MACHINE_DAY_KEY = ["day", "machine_id"]
_PAYLOAD_SCHEMA = "value_a double, value_b double, value_c double, value_d double, programme string, mill_mode string"
_EVENT_SCHEMA = f"day date, machine_id bigint, source string, row_id bigint, ts timestamp_ntz, batch_id bigint, {_PAYLOAD_SCHEMA}"
_RESULT_SCHEMA = (
    f"reading_id bigint, machine_id bigint, date_ab timestamp_ntz, {_PAYLOAD_SCHEMA}"
)


def consolidate(
    readings: DataFrame,
    modes: DataFrame,
    folder: str,
    interval: str | None = None,
    period: str = "month",
    buckets: int = 8,
) -> LiveTable:
    """Enrich each A/B reading with the last known C, D and mode values, updating it when late rows arrive.

    History is partitioned by ``period`` (day, week or month), and end-of-day rows are hashed by machine into
    ``buckets`` partitions. Use finer partitioning for a larger plant. Neither setting may change for an existing folder.
    """
    history_table = KeyedTable(
        f"{folder}/history",
        _EVENT_SCHEMA,
        [*_MACHINE_DAY_KEY, "source", "row_id"],
        partition=partition_by_period("day", period),
    )
    end_of_day_table = KeyedTable(
        f"{folder}/closings",
        f"{_EVENT_SCHEMA}, recency struct<ts: timestamp_ntz, row_id: bigint>",
        ["machine_id", "day", "source"],
        version="recency",
        partition=partition_by_bucket("machine_id", buckets),
    )

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_events_df = history_table.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        updated_days_df = end_of_day_table.upsert(
            _get_end_of_day_candidates(new_events_df)
        )
        end_of_day_df = end_of_day_table.read_matching(
            updated_days_df.select("machine_id")
        ).drop("recency")
        affected_days_df = materialize(
            _get_affected_machine_days(end_of_day_df, updated_days_df, batch_id)
        )
        day_events_df = history_table.read_matching(
            affected_days_df.select(*_MACHINE_DAY_KEY)
        )
        start_of_day_df = affected_days_df.select(F.inline("opening"))
        return _get_changed_readings(
            materialize(union_tables(day_events_df, start_of_day_df)), batch_id
        )

    table = KeyedTable(f"{folder}/table", _RESULT_SCHEMA, ["reading_id"])
    return upsert_rows(
        _events(readings, modes), table, folder, interval, compute_updates
    )


def _events(readings: DataFrame, modes: DataFrame) -> DataFrame:
    """Union readings and mode changes into one event stream, dropping rows with a null timestamp."""
    feeds_df = filter_facets(readings, {"feed": ["AB", "C", "D"]})
    events_df = union_tables(
        project(
            feeds_df,
            "machine_id",
            "ts",
            *VALUE_COLUMNS,
            source="feed",
            row_id="reading_id",
        ),
        project(
            modes,
            "machine_id",
            *_SOURCE_COLUMNS["modes"],
            ts="debut_prog_mode",
            source=F.lit("modes"),
            row_id="change_id",
        ),
    )
    return with_nulls_for_missing(events_df.filter(F.isnotnull("ts"))).withColumn(
        "day", F.col("ts").cast("date")
    )


def _get_end_of_day_candidates(events_df: DataFrame) -> DataFrame:
    """Return the C, D and mode rows, plus a key-only marker row for each machine-day with A/B readings."""
    is_ab = F.col("source") == "AB"
    markers_df = events_df.filter(is_ab).select(*_MACHINE_DAY_KEY, "source").distinct()
    return union_tables(
        events_df.filter(~is_ab).withColumn("recency", F.struct("ts", "row_id")),
        markers_df,
    )


def _get_affected_machine_days(
    end_of_day_df: DataFrame, updated_days_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the machine-days affected by this batch, each with its start-of-day rows in ``opening``."""

    def get_end_of_day_row(source: str) -> Column:
        return F.first(
            F.when(F.col("source") == source, F.struct(*end_of_day_df.columns)),
            ignorenulls=True,
        )

    days_df = (
        union_tables(
            end_of_day_df,
            project(updated_days_df, *_MACHINE_DAY_KEY, touched=F.lit(True)),
        )
        .groupBy(*_MACHINE_DAY_KEY)
        .agg(
            F.bool_or("touched").alias("touched"),
            *(get_end_of_day_row(source).alias(source) for source in _SOURCE_COLUMNS),
        )
    )
    # There is one row per calendar day, so window partitions stay small even for the busiest machine.
    prior_days_window = (
        Window.partitionBy("machine_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_known_rows = F.array(
        *(
            F.last(source, ignorenulls=True).over(prior_days_window)
            for source in _SOURCE_COLUMNS
        )
    )
    start_of_day_df = days_df.withColumn("opening", last_known_rows).withColumn(
        "opening", F.array_compact("opening")
    )
    start_of_day_changed = F.array_contains("opening.batch_id", batch_id)
    return start_of_day_df.filter(F.col("touched") | start_of_day_changed).select(
        *_MACHINE_DAY_KEY, "opening"
    )


def _get_changed_readings(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the as-of joined A/B readings that arrived in this batch or matched a row from it."""
    is_new = F.col("batch_id") == batch_id
    state_cols = {
        source: F.when(
            F.col("source") == source,
            F.struct(*payload_cols, is_new.alias(f"new_{source}")),
        )
        for source, payload_cols in _SOURCE_COLUMNS.items()
    }
    reading_cols = {
        "reading_id": "row_id",
        "date_ab": "ts",
        "new_AB": is_new,
        "is_ab": F.col("source") == "AB",
    }
    timeline_df = project(
        events_df, "machine_id", "value_a", "value_b", **reading_cols, **state_cols
    )
    aligned_df = asof_self_join(
        timeline_df, "date_ab", "reading_id", "is_ab", list(state_cols), ["machine_id"]
    )
    return aligned_df.filter(
        F.greatest(*(f"new_{source}" for source in ("AB", *_SOURCE_COLUMNS)))
    )
