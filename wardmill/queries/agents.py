"""Input and evaluation queries for reinforcement learning agents. Tables: stock_prices, events.

``events`` is treated as an agent log: each user is a run, and each calendar day is an episode of that run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.jobs.prices import load_prices
from wardmill.operators.rows import project
from wardmill.plans import episodes, prices
from wardmill.sources.csv import write_csv
from wardmill.sources.tables import read_table
from wardmill.sources.workspace import new_work_path


def _read_event_log(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").filter(
        F.isnotnull("user_id") & F.isnotnull("ts")
    )
    return project(
        events,
        "ts",
        "event_id",
        run_id="user_id",
        episode=F.col("ts").cast("date"),
        **{measure: "value"}
    )


def _load_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.close_price_windows(
        prices.parse_prices(read_table(spark, data_dir, "stock_prices"))
    )


def price_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw daily prices as CSV and load them into typed columns."""
    source_path = new_work_path(spark, "prices")
    write_csv(read_table(spark, data_dir, "stock_prices"), source_path)
    return load_prices(spark, source_path)


def price_observation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous five closing prices and their changes for each trading day."""
    return _load_price_windows(spark, data_dir).drop("close_price")


def trading_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a five-day trend-following policy and return trade count, reward and profit per ticker."""
    return prices.backtest(_load_price_windows(spark, data_dir))


def episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and total reward of each episode."""
    return episodes.episode_returns(_read_event_log(spark, data_dir, "reward"))


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of episode returns per run."""
    return episodes.policy_summary(episode_returns(spark, data_dir))


def checkpoint_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's evaluations, flagging new best scores and the early stopping point."""
    return episodes.training_progress(
        _read_event_log(spark, data_dir, "score"), order=["ts", "event_id"]
    )


def band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each episode on how consistently its temperature stayed within the comfort band."""
    return episodes.band_scores(_read_event_log(spark, data_dir, "temperature"))
