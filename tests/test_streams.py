"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed batches."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import awkward_tables, write_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plain_pages import ReferencePageQueries
from wardmill.jobs.sensors import store_fences
from wardmill.queries import (
    claims_sql,
    epidemic_sql,
    sensors_sql,
    sentiment_sql,
    vibration_sql,
)
from wardmill.sources.tables import read_table, stream_table
from wardmill.streaming import claims, epidemic, sensors, texts, vibration

NUM_BATCHES = 3


def write_landing_batch(landing_dir: Path, table_name: str, rows: list[tuple]) -> None:
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    write_table(
        str(table_dir / f"{len(list(table_dir.iterdir()))}.parquet"), table_name, rows
    )


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max((job_dir / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_in_shuffled_batches(spark, tmp_path, start_stream, *table_names):
    tables = awkward_tables()
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    for name in table_names:
        random.Random(name).shuffle(tables[name])
    for batch_index in range(NUM_BATCHES):
        for name in table_names:
            write_landing_batch(
                landing_dir, name, tables[name][batch_index::NUM_BATCHES]
            )
        if batch_index == NUM_BATCHES - 1:
            delete_last_commit(job_dir)
        result = start_stream(
            *(stream_table(spark, str(landing_dir), name) for name in table_names),
            str(job_dir),
        ).result()
    return result


@pytest.mark.parametrize(
    "start, names, statement",
    [
        (
            sensors.consolidate,
            ["vibration_readings", "milling_modes"],
            sensors_sql.STREAM_SENSOR_CONSOLIDATE,
        ),
        (
            vibration.minute_stats,
            ["vibration_readings"],
            vibration_sql.STREAM_VIBRATION_MINUTE_STATS,
        ),
        (
            claims.stays_per_facility,
            ["hospital_stays"],
            claims_sql.STREAM_STAYS_PER_FACILITY,
        ),
        (
            claims.procedure_volume,
            ["hospital_acts", "hospital_stays"],
            claims_sql.STREAM_PROCEDURE_VOLUME,
        ),
        (
            epidemic.daily_totals,
            ["epidemic_patients"],
            epidemic_sql.STREAM_EPIDEMIC_DAILY_TOTALS,
        ),
        (
            texts.review_scores,
            ["labelled_reviews"],
            sentiment_sql.STREAM_REVIEW_SCORING,
        ),
    ],
    ids=["sensors", "minutes", "stays", "procedures", "epidemic", "reviews"],
)
def test_final_result_matches_sql(
    spark, tmp_path, awkward_dir, start, names, statement
):
    assert_matches_sql(
        run_in_shuffled_batches(spark, tmp_path, start, *names), awkward_dir, statement
    )


def test_outlier_alerts_match_sql(spark, tmp_path, awkward_dir):
    fences_path = str(tmp_path / "fences")
    store_fences(
        spark, read_table(spark, awkward_dir, "vibration_readings"), fences_path
    )

    def start_stream(readings_df, job_dir):
        return vibration.outlier_alerts(readings_df, fences_path, job_dir)

    alerts_df = run_in_shuffled_batches(
        spark, tmp_path, start_stream, "vibration_readings"
    )
    assert_matches_sql(alerts_df, awkward_dir, vibration_sql.STREAM_OUTLIER_ALERTS)


def test_article_conclusions_match_reference(spark, tmp_path, awkward_dir):
    result = run_in_shuffled_batches(
        spark, tmp_path, texts.article_conclusions, "journal_pages"
    )
    assert_same_rows(
        result, ReferencePageQueries(awkward_dir).stream_article_conclusions()
    )


def test_late_arriving_row_rewrites_only_affected_readings(spark, tmp_path):
    def make_ab_row(reading_id, month):
        return (reading_id, 1, "AB", datetime(2021, month, 1, 12), 1.0, 1.0, None, None)

    def make_c_row(reading_id, month):
        return (
            reading_id,
            1,
            "C",
            datetime(2021, month, 1, 6),
            None,
            None,
            float(reading_id),
            None,
        )

    def run_batch(*readings):
        write_landing_batch(tmp_path, "vibration_readings", list(readings))
        write_landing_batch(tmp_path, "milling_modes", [])
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in ("vibration_readings", "milling_modes")
        )
        return (
            sensors.consolidate(*streams, str(tmp_path / "job"))
            .result()
            .select("reading_id", "value_c")
        )

    run_batch(
        make_ab_row(1, 1),
        make_ab_row(2, 3),
        make_ab_row(3, 5),
        make_c_row(50, 6),
        make_ab_row(4, 6),
        make_ab_row(5, 8),
    )
    assert_same_rows(
        run_batch(make_c_row(20, 2)),
        [(1, None), (2, 20.0), (3, 20.0), (4, 50.0), (5, 50.0)],
    )
    last_load = max((tmp_path / "job" / "table").iterdir())
    assert sorted(pq.read_table(last_load)["reading_id"].to_pylist()) == [2, 3]
