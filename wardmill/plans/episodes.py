"""Evaluate reinforcement learning agents from their logs. Step logs have one row per run, episode and step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.numbers import band_score, finite, is_finite
from wardmill.operators.grouping import sum_by
from wardmill.operators.ordered import checkpoint_progress, with_tiebreaker_id

EPISODE_KEY = ("run_id", "episode")

# Target temperature range, and the evaluation score threshold for early stopping.
COMFORT_BAND = (37.0, 39.0)
STOP_SCORE = 190.0


def episode_returns(steps: DataFrame, reward_column: str = "reward") -> DataFrame:
    """Compute the length and total reward of each episode. Null and non-finite rewards are left out of the sum."""
    return sum_by(
        steps, EPISODE_KEY, n_steps=F.lit(1), total_reward=finite(reward_column)
    )


def policy_summary(returns: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of episode returns per run."""
    return returns.groupBy("run_id").agg(
        F.count("*").alias("n_episodes"),
        F.avg("total_reward").alias("mean_return"),
        F.stddev_pop("total_reward").alias("std_return"),
    )


def band_scores(
    steps: DataFrame,
    value_column: str = "temperature",
    band: tuple[float, float] = COMFORT_BAND,
) -> DataFrame:
    """Count the steps within ``band`` per episode and sum the step scores (+1 inside the band, -1 outside)."""
    score = band_score(value_column, *band)
    return sum_by(
        steps,
        EPISODE_KEY,
        n_steps=F.lit(1),
        n_in_band=(score > 0).cast("int"),
        band_score=score,
    )


def training_progress(
    evaluations: DataFrame, order: Sequence[str], stop_score: float = STOP_SCORE
) -> DataFrame:
    """Number each run's finite evaluation scores in order, flagging new best scores and the early stopping point."""
    finite_scores = with_tiebreaker_id(
        evaluations.filter(is_finite("score")).select("run_id", *order, "score")
    )
    progress = checkpoint_progress(
        finite_scores, "score", [*order, "score", "_copy"], stop_score, ["run_id"]
    )
    return progress.select(
        "run_id", "eval_no", "score", "best_score", "is_best", "is_stop"
    )
