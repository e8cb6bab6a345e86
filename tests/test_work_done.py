"""Performance tests: single scans of large sources, no single-partition plans, and incremental micro-batch cost."""

from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import write_tables
from tests.compare import assert_matches_sql, get_reference_sql
from tests.event_log import logged_work
from tests.test_streams import write_landing_batch
from wardmill.jobs import sensors as sensor_jobs
from wardmill.operators.ordered import with_row_index
from wardmill.plans.sensors import consolidate_landing_table, split_feeds
from wardmill.queries import articles, sentiment, vibration
from wardmill.queries import sensors as sensor_queries
from wardmill.sources.csv import write_csv
from wardmill.sources.tables import read_table, stream_table
from wardmill.streaming import claims, epidemic, sensors


def test_row_index_avoids_single_partition_for_highly_compressed_file(spark, tmp_path):
    path = tmp_path / "regular.parquet"
    encoding = {"use_dictionary": False, "column_encoding": "DELTA_BINARY_PACKED"}
    pq.write_table(pa.table({"ts": np.arange(3_000_000)}), path, **encoding)
    plan = (
        with_row_index(spark.read.parquet(str(path)), ["ts"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert path.stat().st_size < 100_000 and "SinglePartition" not in plan


def test_each_sensor_stage_scans_csv_once(spark, awkward_dir, as_if_large, tmp_path):
    feeds = split_feeds(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("vibration_readings", "milling_modes")
        )
    )
    sources = sensor_jobs.write_feeds(feeds, str(tmp_path))
    n_rows = sum(feed.count() for feed in feeds)
    for stage in (sensor_jobs.consolidate, sensor_jobs.clean, sensor_jobs.features):
        target = str(tmp_path / stage.__name__)
        with logged_work(spark, tmp_path / f"{stage.__name__}-events") as metrics:
            result_df = stage(spark, *sources, target)
        assert 0 < metrics.records_read("Scan csv") <= n_rows
        sources, n_rows = [target], result_df.count()


@pytest.fixture(scope="module")
def long_feeds(spark, tmp_path_factory) -> tuple[str, int]:
    """Return a data directory for two machines and the size in bytes of their uncompressed consolidated CSV."""
    rng = np.random.default_rng(0)
    start = datetime(2021, 1, 1)
    rows = []
    mode_changes = []
    for machine_id, tick in np.ndindex(2, 4000):
        timestamp = start + timedelta(seconds=tick / 4)
        x, y = rng.normal(size=2).round(3).tolist()
        feeds = {
            "AB": (1, x, y, None, None),
            "C": (40, None, None, x, None),
            "D": (4, None, None, None, y),
        }
        for feed, (period, *values) in feeds.items():
            if tick % period == 0:
                rows.append((len(rows), machine_id, feed, timestamp, *values))
        if tick % 200 == 0:
            mode_changes.append(
                (len(mode_changes), machine_id, timestamp, f"P{tick // 200}", "1")
            )
    tables = {"vibration_readings": rows, "milling_modes": mode_changes}
    data_dir = write_tables(tmp_path_factory.mktemp("long_feeds"), tables)
    csv_dir = tmp_path_factory.mktemp("plain")
    write_csv(
        consolidate_landing_table(
            *(read_table(spark, data_dir, name) for name in tables)
        ),
        str(csv_dir),
    )
    return data_dir, sum(file.stat().st_size for file in csv_dir.glob("*.csv"))


@pytest.mark.parametrize(
    "query",
    [
        sensor_queries.sensor_three_stage_run,
        sensor_queries.sensor_features,
        sensor_queries.sensor_clean,
        sensor_queries.sensor_consolidate,
        sensor_queries.sensor_consolidate_exact,
    ],
)
def test_sensor_query_writes_fewer_bytes_than_uncompressed_csv(
    spark, long_feeds, tmp_path, query
):
    data_dir, uncompressed_bytes = long_feeds
    with logged_work(spark, tmp_path / "events") as metrics:
        assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))
    assert 0 < metrics.bytes_written() < uncompressed_bytes


@pytest.mark.parametrize(
    "query",
    [sensor_queries.sensor_consolidate_exact, sensor_queries.sensor_outlier_report],
)
def test_materializing_only_feeds_or_aligned_rows_writes_under_quarter_of_csv_size(
    spark, long_feeds, tmp_path, query
):
    data_dir, uncompressed_bytes = long_feeds
    with logged_work(spark, tmp_path / "events") as metrics:
        assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))
    assert 0 < metrics.bytes_written() < uncompressed_bytes / 4


def test_vibration_outliers_computes_row_index_once(
    spark, small_dir, settings, tmp_path
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    with logged_work(spark, tmp_path / "events") as metrics:
        vibration.vibration_outliers(spark, small_dir).collect()
    quartile_windows, row_index_windows = 1, 1
    assert metrics.runs_of("Window") == quartile_windows + row_index_windows


@pytest.mark.parametrize(
    "query",
    [
        articles.keyword_sentences,
        articles.crawl_next_pages,
        sentiment.conclusion_sentiment_by_term,
        sentiment.scored_abstract_table,
    ],
)
def test_page_query_runs_single_python_operator(spark, awkward_dir, tmp_path, query):
    with logged_work(spark, tmp_path / "events") as metrics:
        query(spark, awkward_dir).collect()
    operators = [op for stage in metrics.stages for op in set(stage.operators)]
    assert [op for op in operators if "Arrow" in op or "Python" in op] == ["MapInArrow"]


def patients(days):
    start = date(2020, 1, 1)
    rows = [
        (region, 0, start + timedelta(day), 1, 1, 1, start)
        for day in days
        for region in range(20)
    ]
    return {"epidemic_patients": rows}


def procedures(facilities):
    stay_keys = [
        (f"{facility:09d}", stay_number)
        for facility in facilities
        for stay_number in range(100)
    ]
    return {
        "hospital_acts": [(*stay_key, "AAFA003", 1) for stay_key in stay_keys],
        "hospital_stays": [(*stay_key, "01", 1, 1, 1012020) for stay_key in stay_keys],
    }


def readings(machines):
    def make_reading(machine, n):
        return (
            1000 * machine + n,
            machine,
            "C" if n % 2 else "AB",
            datetime(2020, 1, 1) + timedelta(machine + n / 4),
        )

    rows = [
        (*make_reading(machine, n), 1.0, 1.0, 1.0, None)
        for machine in machines
        for n in range(200)
    ]
    return {"vibration_readings": rows, "milling_modes": []}


@pytest.mark.parametrize(
    "start, make_rows",
    [
        (epidemic.daily_totals, patients),
        (claims.procedure_volume, procedures),
        (sensors.consolidate, readings),
    ],
)
def test_micro_batch_reads_do_not_scale_with_history(spark, tmp_path, start, make_rows):
    def run_batch(tables):
        for name, rows in tables.items():
            write_landing_batch(tmp_path, name, rows)
        streams = (stream_table(spark, str(tmp_path), name) for name in tables)
        start(*streams, str(tmp_path / "job")).query.awaitTermination()

    records_read = []
    for history in (range(60), range(60, 600)):
        run_batch(make_rows(history))
        with logged_work(spark, tmp_path / f"events-{history.stop}") as metrics:
            run_batch({name: rows[:2] for name, rows in make_rows([7]).items()})
        records_read.append(metrics.records_read())
    assert 0 < records_read[1] < 1.2 * records_read[0]
