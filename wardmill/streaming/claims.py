"""Streaming per-facility claim counts. Late data is never dropped."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.operators.grouping import sum_by
from wardmill.operators.rows import union_tables
from wardmill.plans import claims
from wardmill.sources.keyed_table import KeyedTable, partition_by_bucket
from wardmill.sources.workspace import materialize
from wardmill.streaming.rollup import make_incremental_rollup
from wardmill.streaming.runner import LiveTable, upsert_rows


def _flag_new_stays(stays: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add a flag per condition, set to 1 if a stay matches it for the first time in the current micro-batch.

    In a stream, ``current_timestamp()`` is the batch timestamp, which stays the same when a batch is replayed.
    """
    batch_ts = F.current_timestamp()
    timestamped_df = stays.withColumns(
        {name: F.when(condition, batch_ts) for name, condition in conditions.items()}
    )
    agg_exprs = (
        agg_fn(name).alias(f"{name}_{agg_fn.__name__}")
        for name in conditions
        for agg_fn in (F.min, F.max)
    )
    is_new = {
        name: (F.col(f"{name}_min") == batch_ts) & (F.col(f"{name}_max") == batch_ts)
        for name in conditions
    }
    return (
        timestamped_df.groupBy(*claims.STAY_KEY)
        .agg(*agg_exprs)
        .withColumns({name: is_new[name].cast("long") for name in conditions})
    )


def stays_per_facility(
    stays: DataFrame,
    folder: str,
    double_counted: Collection[str] = claims.DOUBLE_COUNTED_FACILITIES,
    interval: str | None = None,
) -> LiveTable:
    """Maintain running counts of valid stays and emergency admissions per facility."""
    conditions = {"nb_sej": F.lit(True), "nb_urg_hosp": claims.is_emergency()}
    # Version rows by batch ID so that a replayed batch cannot double-count its stays.
    schema = "eta_num string, nb_sej bigint, nb_urg_hosp bigint, batch_id bigint"
    table = KeyedTable(f"{folder}/table", schema, ["eta_num"], version="batch_id")

    def sum_by_facility(df: DataFrame) -> DataFrame:
        return sum_by(df, ["eta_num"], **dict(zip(conditions, conditions)))

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        increments_df = materialize(sum_by_facility(batch_df))
        totals_df = sum_by_facility(
            union_tables(
                increments_df, table.read_matching(increments_df.select("eta_num"))
            )
        )
        return totals_df.withColumn("batch_id", F.lit(batch_id))

    live_table = upsert_rows(
        _flag_new_stays(claims.filter_valid_stays(stays, double_counted), conditions),
        table,
        folder,
        interval,
        compute_updates,
    )
    return LiveTable(live_table.query, lambda: live_table.read().drop("batch_id"))


def procedure_volume(
    acts: DataFrame,
    stays: DataFrame,
    folder: str,
    code: str = claims.DEFAULT_PROCEDURE,
    double_counted: Collection[str] = claims.DOUBLE_COUNTED_FACILITIES,
    interval: str | None = None,
    buckets: int = 8,
) -> LiveTable:
    """Maintain one procedure's volume per facility. Acts are held in streaming state until their stay is valid.

    Stays are hash-partitioned by facility into ``buckets`` partitions. That number must not change for an existing folder.
    """
    activity_df = claims.stay_activity(acts, stays, code, double_counted).filter(
        F.isnotnull("nb_act")
    )
    schema = "eta_num string, rsa_num bigint, nb_act bigint"
    stay_table = KeyedTable(
        f"{folder}/stays",
        schema,
        claims.STAY_KEY,
        partition=partition_by_bucket("eta_num", buckets),
    )
    volume_table = KeyedTable(
        f"{folder}/table", "eta_num string, nb_act bigint", ["eta_num"]
    )
    compute_updates = make_incremental_rollup(
        stay_table, "eta_num", lambda df: sum_by(df, ["eta_num"], nb_act="nb_act")
    )
    return upsert_rows(activity_df, volume_table, folder, interval, compute_updates)
