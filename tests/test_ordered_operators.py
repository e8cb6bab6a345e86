"""Tests that ordered operators match reference results under any partitioning and split skewed keys across tasks."""

import random
from itertools import groupby

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, largest_partition_share
from wardmill.operators.ordered import (
    head_tail,
    observation_windows,
    select_rows_by_index,
    with_tiebreaker_id,
    with_row_index,
)
from wardmill.operators.running import (
    running_max,
    running_last,
    total,
    with_running_aggregates,
)
from wardmill.operators.sizing import MIN_ROWS_SETTING
from wardmill.operators.time_joins import HistoryTable, asof_join, join_on_time


@pytest.mark.parametrize("min_rows, partitions", [(100_000, 8), (100, 5), (1, 70)])
def test_running_aggregates_are_independent_of_partitioning(
    spark, settings, min_rows, partitions
):
    settings(MIN_ROWS_SETTING, str(min_rows))
    settings("spark.sql.shuffle.partitions", str(partitions))
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "", 'é"', "z"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, -0.5, 0.0, 1e-9, 3.0]),
            n,
            rng.choice([None] * 30 + [n, -n]),
        )
        for n in range(1500)
    ]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: [(field is not None, field) for field in row[:3]]
    )
    for _, series in groupby(sorted_rows, key=lambda row: row[0]):
        preceding = []
        for row in series:
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    preceding[-1] if preceding else None,
                )
            )
            preceding += [row[3]] * (row[3] is not None)

    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["key", "time", "id", "v"])
    )
    aggregates = {"sum": total("v"), "max": running_max("v"), "last": running_last("v")}
    assert_same_rows(
        with_running_aggregates(df, ["time", "id"], ["key"], aggregates), expected
    )


def test_skewed_duplicate_rows_are_split_across_partitions(spark, settings):
    settings(MIN_ROWS_SETTING, "1000")
    df = spark.range(60_000).select(
        F.greatest(F.col("id") - 39_999, F.lit(0)).alias("key"), F.lit(1).alias("time")
    )
    indexed_df = with_row_index(with_tiebreaker_id(df), ["time", "_copy"], ["key"])
    assert largest_partition_share(indexed_df) < 0.2
    assert indexed_df.where("key = 0").agg(
        F.count_distinct("row_index"), F.max("row_index")
    ).first() == (40_000, 39_999)


def test_row_index_avoids_join_for_short_series(spark, settings):
    settings(MIN_ROWS_SETTING, "1000")
    indexed_df = with_row_index(
        spark.range(60_000).withColumn("key", F.col("id") % 500), ["id"], ["key"]
    )
    assert "Join" not in indexed_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by", [[], ["key"]])
def test_asof_join_matches_pandas(spark, as_if_large, by):
    rng = random.Random(2)

    def make_random_pdf(n_rows, time_col):
        data = {
            "id": range(n_rows),
            "key": rng.choices([1, 1, 1, 2], k=n_rows),
            time_col: rng.choices(range(60), k=n_rows),
        }
        return pd.DataFrame(data)[["id", *by, time_col]].sort_values([time_col, "id"])

    left_pdf = make_random_pdf(400, "time")
    right_pdf = make_random_pdf(50, "since")
    right_pdf["state"] = rng.choices(["a", "b", None], k=len(right_pdf))
    expected = pd.merge_asof(
        left_pdf,
        right_pdf.drop(columns="id"),
        left_on="time",
        right_on="since",
        by=by or None,
    )
    history = HistoryTable(spark.createDataFrame(right_pdf), "since", "id")
    joined_df = asof_join(spark.createDataFrame(left_pdf), "time", "id", [history], by)
    assert_same_rows(
        joined_df.withColumn("since", F.col("since").cast("double")),
        pa.Table.from_pandas(expected),
    )


def test_join_on_time_preserves_timestamps_from_both_sides(spark, as_if_large):
    left_df = spark.range(100).select(
        F.timestamp_seconds(F.greatest(F.col("id") - 98, F.lit(0))).alias("left")
    )
    right_df = spark.range(-1, 2).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("right")
    )
    joined_df = join_on_time(left_df, right_df, "left", "right").select(
        F.unix_seconds("left"), F.unix_seconds("right")
    )
    assert_same_rows(
        joined_df, [(0, 0)] * 99 + [(1, None), (None, -3600), (None, 3600)]
    )


def test_observation_windows_span_block_boundaries(spark):
    squares_df = spark.range(30).withColumn("v", F.col("id") * F.col("id"))
    windows_df = observation_windows(
        squares_df, "v", ["id"], size=2, bounds=(0, 25), block_rows=4
    )
    expected = [
        (t, [(t - 2) ** 2, (t - 1) ** 2], [max(2 * t - 5, 0), 2 * t - 3])
        for t in range(2, 25)
    ]
    assert_same_rows(windows_df.select("tick", "values", "changes"), expected)


def test_select_rows_by_index(spark):
    df = spark.range(10, 20)
    assert_same_rows(
        select_rows_by_index(df, [-F.col("id")], positions=[0, 3, 99]),
        [(19, 0), (16, 3)],
    )
    with pytest.raises(ValueError):
        select_rows_by_index(df, ["id"], every=2, positions=[1])


def test_head_and_tail_overlap_for_small_table(spark):
    expected = [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 0)]
    assert_same_rows(head_tail(spark.range(2), ["id"]), expected)
