"""Tests for the file-based jobs and the CLI, covering behavior beyond the rows they return."""

import csv
import gzip
import os
import re
import shutil
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from wardmill import cli
from wardmill.jobs import claims, epidemic, prices, sensors
from wardmill.plans import claims as claim_plans
from wardmill.plans import crawl
from wardmill.plans.epidemic import regional_series
from wardmill.plans.sensors import split_feeds
from wardmill.queries import claims_sql, epidemic_sql
from wardmill.queries.catalog import all_queries
from wardmill.queries.sensors import feed_file_manifest
from wardmill.sources.csv import SEMICOLON_DIALECT, write_csv
from wardmill.sources.storage import MissingSourceError
from wardmill.sources.tables import read_table

SINGLE_MACHINE_FEEDS = {
    "vibration_axis_A_axis_B.csv": (
        "t,x,y\n2021-01-01 00:00:00.25,1,2\n2021-01-01 00:00:01.5,3,4\n2021-01-01 00:00:03,5,8\n"
    ),
    "vibration_axis_C.csv": "t,x\n2021-01-01 00:00:01,7\n2021-01-01 00:00:01,8\n",
    "vibration_axis_D.csv": "t,x\n2021-01-01 00:00:00,9\n",
    "milling_modes.csv": "t,p,m\n2021-01-01 00:00:00,P1,2\n2021-01-01 00:00:02,P1,3\n",
}


@pytest.fixture
def storage(tmp_path) -> Path:
    for name, content in SINGLE_MACHINE_FEEDS.items():
        (tmp_path / name).write_text(content)
    return tmp_path


def records(folder: Path) -> list[dict]:
    """Read the rows of a CSV directory without Spark, in file name order."""
    rows = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_cli_runs_all_sensor_stages(spark, storage, capsys):
    assert cli.main(["sensor-stages", str(storage), "--single-machine"]) == 0
    assert "consolidate" in capsys.readouterr().out
    assert [row["value_c"] for row in records(storage / "consolidate")] == [
        "",
        "8.0",
        "8.0",
    ]
    one_hot_by_mode = {
        row["prog_mode"]: row["prog_mode_vec_0"] for row in records(storage / "feature")
    }
    assert one_hot_by_mode == {"P12": "1", "P13": "0"}


def test_compressed_output_matches_uncompressed_and_supports_resume(spark, storage):
    command = ["sensor-stages", str(storage), "--single-machine"]
    assert cli.main(command) == 0
    uncompressed = {stage: records(storage / stage) for stage in sensors.STAGES}

    assert cli.main([*command, "--compress"]) == 0
    for stage in sensors.STAGES:
        texts = [
            gzip.decompress(file.read_bytes()).decode()
            for file in sorted((storage / stage).glob("part-*"))
        ]
        assert (
            [row for text in texts for row in csv.DictReader(text.splitlines())]
            == uncompressed[stage]
            != []
        )

    shutil.rmtree(storage / "feature")
    assert cli.main([*command, "--resume"]) == 0
    assert records(storage / "feature") == uncompressed["feature"] and list(
        (storage / "clean").glob("*.csv.gz")
    )


def test_resumes_after_last_completed_stage(spark, storage):
    def run_and_list_files() -> dict:
        summary = sensors.run_stages(
            spark, str(storage), resume=True, single_machine=True
        )
        assert_same_rows(
            summary.select("stage", "n_rows"),
            [("consolidate", 3), ("clean", 2), ("feature", 2)],
        )
        return {stage: set((storage / stage).iterdir()) for stage in sensors.STAGES}

    def get_rewritten_stages(before: dict, after: dict) -> list[str]:
        return [stage for stage in sensors.STAGES if before[stage] != after[stage]]

    first_run = run_and_list_files()
    (storage / "vibration_axis_C.csv").unlink()
    shutil.rmtree(storage / "feature")
    second_run = run_and_list_files()
    assert get_rewritten_stages(first_run, second_run) == ["feature"]

    # If the clean stage's output is older than the consolidate stage's, it is stale output from an earlier run.
    os.utime(storage / "clean" / "_SUCCESS", (1, 1))
    assert get_rewritten_stages(second_run, run_and_list_files()) == [
        "clean",
        "feature",
    ]


def test_missing_sources_are_reported_and_nothing_is_written(spark, storage, capsys):
    (storage / "vibration_axis_C.csv").unlink()
    (storage / "milling_modes.csv").unlink()
    assert cli.main(["sensor-stages", str(storage)]) == 1
    message = capsys.readouterr().err
    assert "vibration_axis_C.csv" in message and "milling_modes.csv" in message
    for stage in (sensors.clean, sensors.features):
        with pytest.raises(MissingSourceError):
            stage(spark, str(storage / "absent"), str(storage / "target"))
    assert len(list(storage.iterdir())) == 2


def test_export_files_are_in_index_order(spark, small_dir, as_if_large, tmp_path):
    readings = read_table(spark, small_dir, "vibration_readings")
    sensors.export_sorted(spark, readings, str(tmp_path))
    rows = records(tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) > 4
    assert list(rows[0]) == ["row_index", *readings.columns]
    assert [int(row["row_index"]) for row in rows] == list(range(readings.count()))


def test_feed_summary_counts_records_not_lines(spark, awkward_dir):
    feeds = split_feeds(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("vibration_readings", "milling_modes")
        )
    )
    summary = feed_file_manifest(spark, awkward_dir).collect()
    assert {row.feed: row.n_rows for row in summary} == dict(
        zip(("AB", "C", "D", "modes"), (f.count() for f in feeds))
    )
    assert all(row.n_files >= 1 and row.n_bytes > row.n_rows for row in summary)


def test_manifest_has_one_row_per_file(spark, tmp_path):
    (tmp_path / "feeds" / "C").mkdir(parents=True)
    for name in ("1.csv", "2.csv"):
        (tmp_path / "feeds" / "C" / name).write_text("t,x\n1,2\n")
    summary = sensors.feed_manifest(
        spark, str(tmp_path / "feeds"), str(tmp_path / "manifest")
    )
    assert_same_rows(summary, [("C", 2, 16, 2)])
    assert sorted(Path(row["path"]).name for row in records(tmp_path / "manifest")) == [
        "1.csv",
        "2.csv",
    ]


def test_report_from_saved_extract_filters_by_region(spark, awkward_dir, tmp_path):
    acts, stays = (
        read_table(spark, awkward_dir, name)
        for name in ("hospital_acts", "hospital_stays")
    )
    write_csv(claim_plans.act_extract(acts, stays), str(tmp_path))
    sql = f"FROM ({claims_sql.PROCEDURES_BY_REGION_MONTH}) WHERE reg_name = 'OUTRE-MER'"
    assert_matches_sql(
        claims.regional_report(spark, str(tmp_path), ["OUTRE-MER"]), awkward_dir, sql
    )
    assert_matches_sql(
        claim_plans.procedures_by_region_month(acts, stays, ["OUTRE-MER"]),
        awkward_dir,
        sql,
    )


def test_looks_up_regions_in_facility_table(spark, awkward_dir):
    acts, stays = (
        read_table(spark, awkward_dir, name)
        for name in ("hospital_acts", "hospital_stays")
    )
    facilities = spark.sql(
        "SELECT '000000029' eta_num, 'Islands' reg_name FROM range(2)"
    )
    sql = f"SELECT 'Islands', #2, #3 FROM ({claims_sql.PROCEDURES_BY_REGION_MONTH}) WHERE reg_name = 'OUTRE-MER'"
    report = claim_plans.procedures_by_region_month(acts, stays, facilities=facilities)
    extract = claim_plans.act_extract(acts, stays, facilities=facilities)
    for result in (report, claim_plans.extract_by_region_month(extract)):
        assert_same_rows(result, run_sql(awkward_dir, sql))


def test_default_stay_key_includes_facility(spark):
    df = spark.sql(
        "SELECT string(id) eta_num, 7L rsa_num, '01' grg_ghm, 'X' cdc_act FROM range(2)"
    )
    assert_same_rows(claim_plans.stays_per_procedure(df, df), [("X", 2)])
    assert_same_rows(
        claim_plans.stays_per_procedure(df, df, key=["rsa_num"]), [("X", 1)]
    )


def test_claims_columns_are_resolved_by_header_name(spark, tmp_path):
    files = {
        "A": ",CDC_ACT,PHA_ACT,RSA_NUM,ETA_NUM,NBR_EXE_ACT\n0,AAFA003,x,7,011,2\n",
        "B": "ETA_NUM,RSA_NUM,AGE,GRG_GHM,ENT_PRV,ENT_MOD\n011,7,80,05M,5,8\n",
        "C": "ETA_NUM,RSA_NUM,ENT_DAT\n011,7,1022019\n",
        "FB": "ETA_NUM,ACT_COD,ACT_NBR\n011,ATU,3\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    acts, stays, dates, billing, target = (
        str(tmp_path / name) for name in (*files, "extract")
    )
    assert_same_rows(
        claims.facility_report(spark, acts, stays, billing, billing),
        [("011", 1, 1, 6, 2)],
    )
    with pytest.raises(MissingSourceError, match="ent_dat"):
        claims.save_act_extract(spark, acts, stays, target)
    extract = claims.save_act_extract(
        spark, acts, stays, target, dates, splittable=True
    )
    assert_same_rows(extract, [("AAFA003", "011_7", "011", "BRETAGNE", 1022019, 2, 1)])


def test_release_date_is_required_only_for_merge(spark, tmp_path):
    (tmp_path / "release.csv").write_text(
        "reg;cl_age90;jour;hosp;rea;rad;dc\n01;0;2020-03-18;9;3;5;1\n"
    )
    source = str(tmp_path / "release.csv")
    day = date(2020, 3, 18)
    assert_same_rows(
        epidemic.save_daily_totals(spark, source, f"{tmp_path}/totals"),
        [(day, 9, 3, 1, 3.0)],
    )
    with pytest.raises(MissingSourceError, match="published"):
        epidemic.merge_release(spark, source, f"{tmp_path}/table")
    snapshot = epidemic.merge_release(
        spark, source, f"{tmp_path}/table", published="2020-03-18"
    )
    assert_same_rows(snapshot, [(1, 0, day, 9, 3, 1, day)])


def test_billing_tables_do_not_require_sector_column(spark):
    stays = spark.sql(
        "SELECT '1' eta_num, 1L rsa_num, '01' grg_ghm, 8 ent_mod, 5 ent_prv"
    )
    billing = spark.sql(
        "SELECT * FROM VALUES ('1', 'ATU', 2L), ('2', 'ATU', 3L) lines(eta_num, act_cod, act_nbr)"
    )
    visits = claim_plans.emergency_visits(stays, billing, billing, double_counted=["2"])
    assert_same_rows(
        visits,
        [("1", "state-run", 2, 1), ("1", "private", 2, 1), ("2", "private", 3, 0)],
    )


def test_region_filter_keeps_all_dates_and_stacks_from_zero(spark, awkward_dir):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("epidemic_patients", "epidemic_incidence")
    )
    sql = f"SELECT nom_reg, jour, rea, 0, rea FROM ({epidemic_sql.EPIDEMIC_REGIONAL_SERIES}) WHERE nom_reg = 'Île'"
    assert_same_rows(regional_series(*tables, ["Île"]), run_sql(awkward_dir, sql))


def test_release_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    patients = read_table(spark, awkward_dir, "epidemic_patients")
    for name, condition in {
        "early": "published < '2020-03-31'",
        "late": "published >= '2020-03-31'",
    }.items():
        write_csv(patients.where(condition), str(tmp_path / name), SEMICOLON_DIALECT)
    for name in ("late", "early", "early"):
        snapshot = epidemic.merge_release(
            spark, str(tmp_path / name), str(tmp_path / "table")
        )
    assert_matches_sql(snapshot, awkward_dir, epidemic_sql.EPIDEMIC_SNAPSHOT_UPSERT)


def test_loads_prices_for_single_ticker(spark, tmp_path):
    (tmp_path / "share.csv").write_text(
        'Date,Open,High,Low,Close,Volume\n03/01/2021,"1,000.5",2,1,N/A,"2,000"\n'
    )
    expected = [("ZQ", date(2021, 3, 1), 1000.5, 2.0, 1.0, None, 2000)]
    assert_same_rows(prices.load_prices(spark, str(tmp_path), ticker="ZQ"), expected)


def test_result_links_can_be_limited_to_first_page(spark, awkward_dir):
    pages = read_table(spark, awkward_dir, "journal_pages")
    assert_same_rows(
        crawl.result_links(pages, first_page_only=True),
        crawl.result_links(pages).where("page_no = 1"),
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.M) == list(all_queries())


def test_cli_runs_batch_and_streaming_queries(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "stays_per_facility" in capsys.readouterr().out
    cli.main(
        ["query", "stays_per_facility", small_dir, "--output", f"{tmp_path}/batch"]
    )
    cli.main(
        [
            "stream-stays",
            f"{small_dir}/hospital_stays.parquet",
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/live",
        ]
    )
    batch, stream = (
        pd.read_parquet(tmp_path / d).set_index("eta_num").nb_sej.to_dict()
        for d in ("batch", "live")
    )
    assert batch and batch == stream
