"""Tests that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import run_sql
from wardmill.operators.distributions import density
from wardmill.queries import claims, claims_sql, vibration, vibration_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_channel_values(data_dir, group_cols):
    readings = pd.read_parquet(f"{data_dir}/vibration_readings.parquet")
    values = readings.melt(
        "machine_id", [f"value_{channel}" for channel in "abcd"], "channel"
    )
    values = values[np.isfinite(values.value)].assign(
        channel=lambda df: df.channel.str[-1]
    )
    return {key: group.value.to_numpy() for key, group in values.groupby(group_cols)}


def assert_rank_is_close(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_quartiles(spark, data_dir):
    groups = read_channel_values(data_dir, ["machine_id", "channel"])
    for row in vibration.approx_channel_quartiles(spark, data_dir).collect():
        values = groups.pop((row.machine_id, row.channel))
        assert row.n_values == len(values) and row.q1 <= row.q2 <= row.q3
        for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_rank_is_close(values, estimate, quantile)
    assert not groups


def test_outlier_counts_are_exact_for_approx_iqr_bounds(spark, data_dir):
    groups = read_channel_values(data_dir, ["channel"])
    for row in vibration.approx_outlier_counts(spark, data_dir).collect():
        values = groups.pop((row.channel,))
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_rank_is_close(values, row.q1, 0.25)
        assert_rank_is_close(values, row.q3, 0.75)
        assert (
            row.n_outliers
            == ((values <= row.q1 - iqr_margin) | (values >= row.q3 + iqr_margin)).sum()
        )
    assert not groups


def assert_density_close(estimate: pd.DataFrame, exact: pd.DataFrame):
    merged = estimate.merge(
        exact, on=["channel", "point_no"], how="outer", suffixes=("", "_exact")
    )
    assert np.allclose(merged.x, merged.x_exact, rtol=1e-12)
    peak_density = merged.groupby("channel").density_exact.transform("max")
    assert (abs(merged.density - merged.density_exact) <= 0.01 * peak_density).all()


def test_binned_density(spark, data_dir):
    exact = run_sql(data_dir, vibration_sql.CHANNEL_DENSITY).to_pandas()
    assert_density_close(
        vibration.approx_channel_density(spark, data_dir).toPandas(), exact
    )


def test_binned_density_when_outliers_make_grid_miss_peak(spark):
    values = np.append(np.random.default_rng(5).normal(size=50_000), [-405.0, 585.0])
    df = spark.createDataFrame(pa.table({"channel": ["a"] * len(values), "v": values}))
    estimate, exact = (
        density(df, "v", ["channel"], exact=exact).toPandas() for exact in (False, True)
    )
    assert_density_close(estimate, exact)


def test_approx_stays_per_procedure(spark, data_dir):
    exact = (
        run_sql(data_dir, claims_sql.PROCEDURE_REACH)
        .to_pandas()
        .set_index("cdc_act")
        .sort_index()
    )
    estimate = (
        claims.approx_stays_per_procedure(spark, data_dir)
        .toPandas()
        .set_index("cdc_act")
        .sort_index()
    )
    assert estimate.n_acts.equals(exact.n_acts)
    assert ((estimate >= 1) & (abs(estimate - exact) <= 0.05 * exact + 1)).all(
        axis=None
    )
