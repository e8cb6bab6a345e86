"""Parse daily stock prices, build observation windows for a trading agent and backtest its policy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.dates import parse_date
from wardmill.functions.numbers import zero_if_null, parse_decimal, parse_integer
from wardmill.operators.ordered import observation_windows, with_tiebreaker_id
from wardmill.operators.rows import union_tables, project
from wardmill.operators.running import running_last, with_running_aggregates
from wardmill.sources.workspace import materialize

# Maps a window's prices and price changes to a trading signal: true for buy, false for sell.
Policy = Callable[[Column, Column], Column]

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def parse_prices(raw_prices: DataFrame) -> DataFrame:
    """Parse dates, prices and volumes. Invalid values become null without affecting the rest of the row."""
    return project(
        raw_prices,
        "ticker",
        trade_date=parse_date("price_date", "MM/dd/yyyy"),
        **{name: parse_decimal(name) for name in PRICE_COLUMNS},
        volume=parse_integer("volume"),
    )


def close_price_windows(
    prices: DataFrame, size: int = 5, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Return the previous ``size`` closing ``prices`` and their ``changes`` for each ticker and trading day.

    Each window excludes the current day's ``close_price`` (the execution price) to avoid look-ahead bias.
    """
    close_prices = with_tiebreaker_id(
        prices.select("ticker", "trade_date", "close_price").dropna()
    )
    order = ["trade_date", "close_price", "_copy"]
    windows = observation_windows(
        close_prices, "close_price", order, ["ticker"], size, bounds
    )
    return project(
        windows,
        "ticker",
        "tick",
        "trade_date",
        "close_price",
        prices="values",
        changes="changes",
    )


def follow_trend(prices: Column, changes: Column) -> Column:
    """Signal a buy if the last price in the window is higher than the first."""
    return F.element_at(prices, -1) > F.element_at(prices, 1)


def batch_policy(signal_fn: Callable[[np.ndarray, np.ndarray], ArrayLike]) -> Policy:
    """Wrap ``signal_fn`` as an Arrow UDF policy. It receives price and change matrices with one row per window."""

    @F.arrow_udf("boolean")
    def should_buy(prices: pa.Array, changes: pa.Array) -> pa.Array:
        matrices = (
            windows.flatten().to_numpy().reshape(len(windows), -1)
            for windows in (prices, changes)
        )
        return pa.array(np.asarray(signal_fn(*matrices), bool))

    return should_buy


def backtest(windows: DataFrame, policy: Policy = follow_trend) -> DataFrame:
    """Backtest ``policy`` on ``close_price_windows``, returning trade count, total reward and total profit per ticker.

    Assumes no initial position, no fees and no orders at a price of 0 or less. A trade is a buy paired with the
    next sell. A position is open if and only if the last signal was a buy, so no step-by-step simulation is
    needed: orders execute at the steps where the signal changes.
    """
    signal = F.when(F.col("close_price") > 0, policy(F.col("prices"), F.col("changes")))
    steps = materialize(project(windows, "ticker", "tick", "close_price", buys=signal))
    positions = with_running_aggregates(
        steps.filter(F.isnotnull("buys")),
        ["tick"],
        ["ticker"],
        {"held": running_last("buys")},
    )
    executions = materialize(
        positions.filter(F.col("buys") != F.coalesce("held", F.lit(False)))
    )
    trades = with_running_aggregates(
        executions, ["tick"], ["ticker"], {"paid": running_last("close_price")}
    ).filter(~F.col("buys"))
    by_ticker = union_tables(
        steps, trades.select("ticker", "close_price", "paid")
    ).groupBy("ticker")
    return by_ticker.agg(
        F.count("tick").alias("n_steps"),
        F.count("paid").alias("n_trades"),
        F.round(zero_if_null(F.sum(F.col("close_price") - F.col("paid"))), 6).alias(
            "total_reward"
        ),
        F.coalesce(F.product(F.try_divide("close_price", "paid")), F.lit(1.0)).alias(
            "total_profit"
        ),
        F.coalesce(
            F.max_by("buys", F.when(F.isnotnull("buys"), F.col("tick"))), F.lit(False)
        ).alias("holding"),
    )
