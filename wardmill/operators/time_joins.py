"""Temporal joins: as-of joins, and equi-joins on exact or truncated timestamps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.dates import floor_time
from wardmill.operators.joins import merge_outer
from wardmill.operators.rows import union_tables, project
from wardmill.operators.running import running_last, with_running_aggregates


class HistoryTable(NamedTuple):
    """A table whose rows are each effective from their ``time``. Ties are resolved by the highest ``tiebreak``."""

    table: DataFrame
    time: str
    tiebreak: str


def asof_self_join(
    timeline: DataFrame,
    time: str,
    row_id: str,
    left_flag: str,
    states: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """As-of join inputs that are already in one table, avoiding a separate scan for each.

    Returns the rows where ``left_flag`` is true. Each of ``states`` is a struct column populated by other
    rows, and is replaced by the fields of its latest value at or before the row's time. Ties are resolved
    by the highest ``row_id``, and rows with a null time never match.
    """
    latest_states = {
        state: running_last(F.when(F.isnotnull(time), F.col(state))) for state in states
    }
    aligned = with_running_aggregates(
        timeline, [time, left_flag, row_id], by, latest_states
    ).filter(F.col(left_flag))
    return aligned.select(
        *timeline.drop(left_flag, *states).columns, *(f"{state}.*" for state in states)
    )


def asof_join(
    left: DataFrame,
    time: str,
    row_id: str,
    histories: Sequence[HistoryTable],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest row at or before its time in each history table.

    All columns of the matched row are added, nulls included, except for its ``by`` and tiebreak columns. Rows
    with a null time never match. ``row_id`` lets many left rows with the same time be split across tasks.

    All tables are unioned into one timeline, so any number of histories costs a single shuffle and each
    row is only compared with adjacent rows.
    """
    states = [f"_state_{index}" for index in range(len(histories))]
    tables = [left.withColumn("_is_left", F.lit(True))]
    for state, (table, valid_from, tiebreak) in zip(states, histories):
        payload = F.struct(*table.drop(*by, tiebreak).columns)
        tables.append(
            project(
                table,
                *by,
                **{time: valid_from, row_id: tiebreak, state: payload},
                _is_left=F.lit(False),
            )
        )
    return asof_self_join(union_tables(*tables), time, row_id, "_is_left", states, by)


def join_on_time(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    by: Sequence[str] = (),
    unit: str | None = None,
) -> DataFrame:
    """Full outer join on equal timestamps that keeps both time columns.

    If ``unit`` is given, the left time is first truncated to it, to match a coarser-grained right side.
    """
    time_key = floor_time(left_time, unit) if unit else F.col(left_time)
    sides = left.withColumn("_moment", time_key), right.withColumn(
        "_moment", F.col(right_time)
    )
    return merge_outer(*sides, [*by, "_moment"]).drop("_moment")
