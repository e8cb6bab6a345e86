"""Tests that skew-aware joins return the same rows as Spark's built-in join."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, largest_partition_share
from wardmill.operators.joins import (
    anti_join,
    skew_join,
    lookup_join,
    merge_left,
    semi_join,
)
from wardmill.operators.sizing import MIN_ROWS_SETTING

JOIN_KEYS = ["name", "number"]


@pytest.fixture
def sides(spark):
    """Return join inputs with hot keys on the left, right or both sides, including matched, unmatched and null keys."""
    rng = random.Random(3)

    def create_skewed_df(value_col, hot_names, rare_names):
        names = hot_names * 60 + rare_names * 2
        values = [rng.randrange(3) for _ in names]
        return spark.createDataFrame(
            pa.table({"name": names, "number": [1] * len(names), value_col: values})
        )

    return (
        create_skewed_df(
            "x", ["left", "both", "only left", None], ["right", "cold", "lone left"]
        ),
        create_skewed_df(
            "y", ["right", "both", "only right", None], ["left", "cold", "lone right"]
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_skew_join_matches_builtin_join(sides, as_if_large, how):
    left, right = sides
    assert_same_rows(
        skew_join(left, right, JOIN_KEYS, how), left.join(right, JOIN_KEYS, how)
    )


@pytest.mark.parametrize(
    "join, how",
    [(semi_join, "left_semi"), (anti_join, "left_anti"), (lookup_join, "inner")],
)
def test_semi_anti_and_lookup_joins_match_builtin_join(sides, as_if_large, join, how):
    left, right = sides
    assert_same_rows(join(left, right, JOIN_KEYS), left.join(right, JOIN_KEYS, how))


def test_skew_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, settings, as_if_large
):
    settings(MIN_ROWS_SETTING, "1000")
    settings("spark.sql.adaptive.enabled", "false")
    facts = spark.range(0, 60_000, 1, 16).select(
        F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup = spark.range(60_000).toDF("key")
    assert largest_partition_share(facts.join(lookup, "key", "full")) > 0.45
    assert largest_partition_share(skew_join(facts, lookup, ["key"], "full")) < 0.3


def test_skew_join_is_correct_when_shuffle_output_is_lost_midway(
    spark, sides, settings, as_if_large
):
    settings("spark.sql.adaptive.enabled", "false")
    left, right = sides
    joined_rdd = skew_join(left, right, JOIN_KEYS, "full").rdd
    sc = spark.sparkContext
    midpoint = joined_rdd.getNumPartitions() // 2
    rows = sc.runJob(joined_rdd, list, range(midpoint))

    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    for shuffle_id in filter(
        map_output_tracker.containsShuffle, range(sc._jsc.sc().newShuffleId())
    ):
        map_output_tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    rows += sc.runJob(joined_rdd, list, range(midpoint, joined_rdd.getNumPartitions()))
    assert_same_rows(rows, left.join(right, JOIN_KEYS, "full"))


def test_lookup_join_respects_broadcast_threshold(spark, settings):
    def get_physical_plan():
        lookup = spark.range(5000).withColumn("name", F.md5(F.col("id").cast("string")))
        return (
            lookup_join(spark.range(50_000), lookup, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_physical_plan()
    settings("spark.sql.autoBroadcastJoinThreshold", "10000")
    assert "Broadcast" not in get_physical_plan()


def test_merge_left_suffixes_duplicate_column_names(spark):
    df = spark.range(1).withColumn("text", F.lit("a"))
    assert merge_left(df, df, ["id"], "_en").columns == ["id", "text", "text_en"]
