"""Tests on small inputs with hand-computed expected results."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wardmill.jobs.sentiment import compare_on_conclusions
from wardmill.plans import claims, prices, sensors
from wardmill.sources.csv import read_csv_inferred
from wardmill.sources.tables import SCHEMAS


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1)


def make_timestamp(seconds):
    return datetime(2021, 1, 1, 0, 0, int(seconds), int(seconds % 1 * 1e6))


def create_claims_tables(spark):
    stays = table(
        spark,
        "hospital_stays",
        ("000000001", 1, "01", 1, 1, 5032020),
        ("000000001", 1, "90", 1, 1, 6042021),
        ("000000002", 1, "90", 1, 1, 7032020),
        ("000000011", 1, None, 1, 1, 31022020),
    )
    acts = table(
        spark,
        "hospital_acts",
        *[("000000001", 1, "B", 1)] * 2,
        ("000000001", 1, "D", 1),
        ("000000002", 1, "A", 1),
        ("000000002", 1, "C", 1),
        ("000000011", 1, "C", 1),
        ("000000003", 9, "B", 1),
        ("000000004", 9, "A", 1),
    )
    return acts, stays


def test_regional_report(spark):
    # Code A has no valid stay, so B and C are the first two codes. The first stay has records in March and April.
    report = claims.procedures_by_region_month(*create_claims_tables(spark), n_codes=2)
    assert_same_rows(
        report, [("BRETAGNE", 3, 2), ("BRETAGNE", 4, 2), ("ILE_DE_FRANCE", 3, 1)]
    )


def test_extract_coverage(spark):
    billing = table(
        spark,
        "outpatient_billing",
        ("990000001", "private", "ATU", 1),
        ("000000001", "private", None, 1),
    )
    coverage = claims.extract_coverage(*create_claims_tables(spark), billing, n_codes=2)
    assert_same_rows(coverage, [("code", 3, 2, 2 / 3), ("facility", 6, 4, 4 / 6)])


def test_exact_consolidation(spark):
    readings = table(
        spark,
        "vibration_readings",
        (1, 7, "AB", make_timestamp(1.25), 1.0, 2.0, None, None),
        (2, 7, "AB", make_timestamp(9.5), 3.0, 4.0, None, None),
        (3, 7, "D", make_timestamp(1), None, None, None, 5.0),
        (4, 7, "D", make_timestamp(1), None, None, None, 6.0),
        (5, 7, "D", make_timestamp(2), None, None, None, 7.0),
        (6, 7, "C", make_timestamp(1), None, None, 8.0, None),
    )
    modes = table(spark, "milling_modes", (1, 7, make_timestamp(0), "P1", "2"))
    mode = (make_timestamp(0), "P1", "2")
    missing_ab = (None, 7, None, None, None)
    expected = [
        (*missing_ab, None, None, *mode, None, None),
        (
            1,
            7,
            make_timestamp(1.25),
            1.0,
            2.0,
            make_timestamp(1),
            6.0,
            *mode,
            make_timestamp(1),
            8.0,
        ),
        (*missing_ab, make_timestamp(2), 7.0, *mode, None, None),
        (2, 7, make_timestamp(9.5), 3.0, 4.0, *[None] * 7),
    ]
    assert_same_rows(
        sensors.consolidate_exact(sensors.split_feeds(readings, modes)), expected
    )


def test_feature_vectors(spark):
    df = spark.sql("""SELECT *, 7 machine_id, 0 date_ab, 'P1' programme
           FROM VALUES (1, 1d, 30d, 5d, 2d, '2'), (2, 2d, 20d, 5d, 0d, '1'), (3, 3d, 10d, 5d, 4d, '2')
           AS t(reading_id, value_a, value_b, value_c, value_d, mill_mode)""")
    vectors = sensors.build_feature_vectors(df).select(
        "reading_id", "channels", "prog_mode_vec"
    )
    assert_same_rows(
        vectors,
        [(1, [-1, 1, 0, 0], [1]), (2, [0, 0, 0, -1], [0]), (3, [1, -1, 0, 1], [1])],
    )


def test_model_agreement_on_conclusions(spark, tmp_path):
    logits = "binary_logit_negative,binary_logit_positive,tone_logit_positive,tone_logit_negative,tone_logit_neutral"
    rows = "1,0,2,2,0,0.5\n2,1,1,1,1,0.5\n3,0,0,0,0,0.5\n4,0,1,1,0,0.5\n"
    (tmp_path / "scores.csv").write_text(f"page_id,{logits}\n{rows}")
    agreement = compare_on_conclusions(
        spark, str(tmp_path / "scores.csv"), str(tmp_path / "out")
    )
    assert_same_rows(
        agreement.select("page_id", "path", "n_tone", "n_path", "share"),
        [
            (1, "0/1", 3, 2, 0.5),
            (2, "0/0", 3, 1, 0.25),
            (3, "2/0", 1, 1, 0.25),
            (4, "0/1", 3, 2, 0.5),
        ],
    )
    expected_tree = [
        ("0", 1, 3),
        ("2", 1, 1),
        ("0/0", 2, 1),
        ("0/1", 2, 2),
        ("2/0", 2, 1),
    ]
    assert_same_rows(
        read_csv_inferred(spark, str(tmp_path / "out" / "tree")), expected_tree
    )


def test_backtest_with_custom_policy(spark, as_if_large):
    # Ticker A buys at 10, cannot sell at 0, sells at 15, buys at 20, sells at 10 and buys at 7.
    steps = [
        (-1, 99),
        (1, 10),
        (1, 11),
        (-1, 0),
        (-1, 15),
        (-1, 16),
        (1, 20),
        (-1, 10),
        (1, 7),
        (-1, -3),
    ]
    rows = [
        ("A", tick, float(price), [0.0, 0.0], [0.0, float(sign)])
        for tick, (sign, price) in enumerate(steps)
    ]
    schema = "ticker string, tick long, close_price double, prices array<double>, changes array<double>"
    windows = spark.createDataFrame([*rows, ("B", *rows[3][1:])], schema).orderBy(
        F.desc("tick")
    )
    result = prices.backtest(
        windows, prices.batch_policy(lambda _, changes: changes[:, -1] > 0)
    )
    assert_same_rows(
        result, [("A", 10, 2, -5.0, 0.75, True), ("B", 1, 0, 0.0, 1.0, False)]
    )
