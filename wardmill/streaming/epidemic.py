"""Streaming national epidemic totals. Releases and revisions may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.operators.grouping import sum_by
from wardmill.plans import epidemic
from wardmill.sources.keyed_table import KeyedTable, partition_by_period
from wardmill.streaming.rollup import make_incremental_rollup
from wardmill.streaming.runner import LiveTable, upsert_rows

_COUNTS_SCHEMA = "hosp bigint, rea bigint, dc bigint"


def daily_totals(
    patients: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain daily totals. A revision replaces a region's counts rather than adding to them."""

    def sum_by_day(df: DataFrame) -> DataFrame:
        return sum_by(
            df,
            ["jour"],
            n_regions=F.lit(1),
            **{name: name for name in epidemic.COUNT_COLUMNS},
        )

    release_schema = f"jour date, reg bigint, {_COUNTS_SCHEMA}, published date"
    region_table = KeyedTable(
        f"{folder}/regions",
        release_schema,
        ["jour", "reg"],
        "published",
        partition_by_period("jour"),
    )
    totals_table = KeyedTable(
        f"{folder}/table", f"jour date, n_regions bigint, {_COUNTS_SCHEMA}", ["jour"]
    )
    compute_updates = make_incremental_rollup(region_table, "jour", sum_by_day)
    return upsert_rows(
        epidemic.filter_all_ages(patients),
        totals_table,
        folder,
        interval,
        compute_updates,
    )
