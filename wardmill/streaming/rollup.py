"""Incremental aggregation over updatable rows, whose old values a streaming sum cannot retract."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardmill.sources.keyed_table import KeyedTable


def make_incremental_rollup(
    detail_table: KeyedTable,
    group_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], DataFrame]:
    """Build an ``upsert_rows`` callback that upserts a batch into ``detail_table`` and re-aggregates only affected groups.

    ``group_col`` must be the table's first key column, so that stored rows of other groups can be skipped.
    """

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return aggregate(
            detail_table.read_matching(detail_table.upsert(batch_df).select(group_col))
        )

    return compute_updates
