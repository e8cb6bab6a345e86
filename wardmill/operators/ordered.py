"""Operators on ordered series. Sorting is ascending with nulls first; see ``running`` for how they scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName
from wardmill.operators.running import (
    running_max,
    running_last,
    total,
    with_running_aggregates,
)
from wardmill.sources.workspace import materialize

_WINDOW_BLOCK_ROWS = 4096


def with_row_index(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_index",
) -> DataFrame:
    """Add a consecutive, zero-based row index within each series."""
    return with_running_aggregates(df, order, by, {name: total(F.lit(1))})


def with_tiebreaker_id(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``_copy`` sort tiebreaker, so duplicate rows can be split across tasks."""
    return materialize(df.withColumn("_copy", F.monotonically_increasing_id()))


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in each column with its last non-null value. Leading nulls remain null."""
    last_values = {f"_last_{name}": running_last(name) for name in columns}
    filled = {name: F.coalesce(name, f"_last_{name}") for name in columns}
    return (
        with_running_aggregates(df, order, by, last_values)
        .withColumns(filled)
        .drop(*last_values)
    )


def select_rows_by_index(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    *,
    every: int | None = None,
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Keep every n-th row of each series, or the rows at given positions, with their ``row_index``."""
    if (every is None) == (positions is None):
        raise ValueError("Give either every or positions.")
    if every is not None and every < 1:
        raise ValueError("every must be at least 1.")
    index = F.col("row_index")
    return with_row_index(df, order, by).filter(
        index % every == 0 if every else index.isin(list(positions))
    )


def head_tail(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, with their ``side`` and one-based rank from that end (``place``).

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """
    row = F.struct(*order, *(name for name in df.columns if name not in order))

    def take_top_n(side: str, ascending: bool) -> DataFrame:
        top_rows = df.orderBy(*order, ascending=ascending).limit(n)
        ranked = top_rows.agg(
            F.sort_array(F.collect_list(row), ascending).alias("rows")
        )
        numbered = ranked.select(F.posexplode("rows").alias("position", "row"))
        return numbered.select(
            F.lit(side).alias("side"), (F.col("position") + 1).alias("place"), "row.*"
        )

    return (
        take_top_n("head", True)
        .unionByName(take_top_n("tail", False))
        .select("side", "place", *df.columns)
    )


def observation_windows(
    df: DataFrame,
    value: str,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    size: int = 5,
    bounds: tuple[int, int] | None = None,
    block_rows: int = _WINDOW_BLOCK_ROWS,
) -> DataFrame:
    """Add each row's index (``tick``), the previous ``size`` ``values`` and their differences (``changes``).

    Only rows with a full window are kept, and only ticks in ``[start, end)`` if ``bounds`` is given.
    The first value of a series has change 0. Series are partitioned into blocks of ticks, and each block
    overlaps the previous one by the few rows needed for the lookback.
    """
    block_rows = max(block_rows, size + 1)
    tick = F.col("tick")
    primary_block = F.floor(tick / block_rows)
    overlap_block = F.floor((tick + size + 1) / block_rows)
    blocks = with_row_index(df, order, by, "tick").withColumn(
        "_block", F.explode(F.sequence(primary_block, overlap_block))
    )
    block_window = Window.partitionBy(*by, "_block").orderBy("tick")
    history = [
        F.lag(value, offset).over(block_window) for offset in range(size + 1, 0, -1)
    ]
    lags = [F.col("_history")[position] for position in range(size + 1)]
    row_filter = (F.col("_block") == primary_block) & (tick >= size)
    if bounds:
        row_filter &= (tick >= bounds[0]) & (tick < bounds[1])
    return (
        blocks.withColumn("_history", F.array(*history))
        .filter(row_filter)
        .withColumn("values", F.array(*lags[1:]))
        .withColumn(
            "changes",
            F.array(
                *(curr - F.coalesce(prev, curr) for prev, curr in zip(lags, lags[1:]))
            ),
        )
        .drop("_block", "_history")
    )


def checkpoint_progress(
    df: DataFrame,
    score: str,
    order: Sequence[ColumnOrName],
    threshold: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``eval_no``, the running ``best_score``, ``is_best`` and ``is_stop`` to an evaluation log.

    ``is_best`` marks a score strictly above all earlier ones, ``is_stop`` the first to reach ``threshold``.
    """
    current_score = F.col(score)
    previous_best = F.col("_best_before")
    log = with_running_aggregates(
        df,
        order,
        by,
        {"eval_no": total(F.lit(1)), "_best_before": running_max(current_score)},
    )
    return log.withColumns(
        {
            "best_score": F.greatest(previous_best, current_score),
            "is_best": previous_best.isNull() | (current_score > previous_best),
            "is_stop": (current_score >= threshold)
            & (previous_best.isNull() | (previous_best < threshold)),
        }
    ).drop("_best_before")
