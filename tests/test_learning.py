"""Tests for trained models: validation accuracy, data leakage and convergence to the exact optimum."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.plain_pages import ReferencePageQueries, evidence
from wardmill.jobs.pairs import make_submission
from wardmill.jobs.sentiment import classify_reviews
from wardmill.models.softmax_head import SoftmaxHead, fit_head
from wardmill.models.term_classifier import TermClassifier
from wardmill.plans import pairs as pair_plans
from wardmill.plans import sensors as sensor_plans
from wardmill.plans import sentiment as sentiment_plans
from wardmill.queries import pairs, sensors, sensors_sql, sentiment
from wardmill.sources.tables import read_table


def table(data_dir, name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_csv_output(folder) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def read_valid_pairs(data_dir) -> pd.DataFrame:
    pairs_pdf = table(data_dir, "sentence_pairs").sort_values("pair_id")
    return pairs_pdf[
        [
            v is not None and len(v) == 16 and np.isfinite(v).all()
            for v in pairs_pdf.encoder_vector
        ]
    ]


def filter_labelled_train_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[(pdf.dataset == "train") & pdf.label.isin([0, 1, 2])]


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.stack(pdf.encoder_vector), np.ones(len(pdf))])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_train_valid_split_is_deterministic_and_proportional_per_label(
    spark, medium_dir
):
    result = pairs.train_valid_split(spark, medium_dir).toPandas()
    assert len(result) == len(
        filter_labelled_train_rows(table(medium_dir, "sentence_pairs"))
    )
    for pdf in (result, *(group for _, group in result.groupby("label"))):
        assert abs(
            (pdf.subset == "valid").sum() - 0.2 * len(pdf)
        ) <= 1 + 1.6 * math.sqrt(len(pdf))
    repartitioned_df = read_table(spark, medium_dir, "sentence_pairs").repartition(
        5, "premise"
    )
    valid_ids = set(result.pair_id[result.subset == "valid"])
    for seed, should_match in ((2020, True), (1, False)):
        rerun_rows = (
            pair_plans.split(repartitioned_df, seed=seed)
            .where("subset = 'valid'")
            .select("pair_id")
            .collect()
        )
        assert ({row.pair_id for row in rerun_rows} == valid_ids) is should_match


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_softmax_head_matches_gradient_descent_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = read_valid_pairs(data_dir)
    x = build_design_matrix(filter_labelled_train_rows(pdf))
    y = np.eye(3)[filter_labelled_train_rows(pdf).label.astype(int)]
    weights = np.zeros((17, 3))
    penalty = np.array([[0.01]] * 16 + [[0.0]])
    for _ in range(15_000):
        weights -= 0.3 * (x.T @ (softmax(x @ weights) - y) / len(x) + penalty * weights)
    result = pairs.pair_head_fit(spark, data_dir).toPandas().sort_values("pair_id")
    expected = softmax(build_design_matrix(pdf) @ weights)
    assert list(result.pair_id) == list(pdf.pair_id) and list(
        result.prediction
    ) == list(expected.argmax(axis=1))
    assert np.allclose(
        result[["prob_0", "prob_1", "prob_2"]], expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("huge, label", [(1e6, 0), (1e9, 0), (1e9, 1), (1e9, 2)])
def test_softmax_head_converges_with_extreme_outlier(spark, medium_dir, huge, label):
    pairs_df = read_table(spark, medium_dir, "sentence_pairs")
    outlier_columns = {
        "dataset": F.lit("train"),
        "label": F.lit(label),
        "encoder_vector": F.lit([huge] + [0.0] * 15),
    }
    with_outlier_df = pairs_df.union(
        pairs_df.limit(1).withColumns(outlier_columns).withColumn("pair_id", F.lit("0"))
    )
    pdf = filter_labelled_train_rows(read_valid_pairs(medium_dir))
    x = np.vstack([build_design_matrix(pdf), [huge, *[0] * 15, 1]])
    y = np.eye(3)[[*pdf.label.astype(int), label]]
    weights = pair_plans.fit_pair_head(with_outlier_df).weights
    gradient = (softmax(x @ weights.T) - y).T @ x / len(x) + 0.01 * weights * (
        np.arange(17) < 16
    )
    assert np.abs(gradient).max() < 1e-8
    losses = [
        row.loss for row in sorted(pair_plans.head_history(with_outlier_df).collect())
    ]
    assert losses[-1] < min(losses[0], math.log(3))


def test_fit_head_raises_when_not_converged(spark):
    df = spark.sql("SELECT array(double(id)) vector, int(id > 7) label FROM range(20)")
    with pytest.raises(ArithmeticError, match="2 steps"):
        fit_head(df, "vector", 1, "label", 2, penalty=0.005, max_steps=2)


def test_term_classifier_handles_large_vocabulary(spark):
    term = F.col("id") % 40_000
    df = spark.range(200_000).select(
        "id", F.array(term.cast("string")).alias("terms"), (term % 2).alias("label")
    )
    scored_df = TermClassifier.fit(df, F.col("terms"), "label", n_classes=2).classify(
        df
    )
    assert (
        scored_df.where(
            F.get("probabilities", F.col("label").cast("int")) > 0.5
        ).count()
        > 0.99 * 200_000
    )


@pytest.mark.parametrize("classes", [[0, 2], [2]])
def test_saved_head_assigns_zero_probability_to_unseen_classes(
    spark, small_dir, tmp_path, classes
):
    pairs_df = read_table(spark, small_dir, "sentence_pairs")
    pair_plans.fit_pair_head(pairs_df.where(F.col("label").isin(classes))).save(
        spark, str(tmp_path)
    )
    result = pair_plans.predict_with_head(
        pairs_df, SoftmaxHead.load(spark, str(tmp_path))
    ).toPandas()
    assert (result.prob_1 == 0).all() and np.allclose(result.prob_0 + result.prob_2, 1)
    assert set(result.prediction) == set(classes)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_epoch_metrics_match_epoch_weights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = filter_labelled_train_rows(read_valid_pairs(data_dir))
    labels = pdf.label.to_numpy(int)
    valid_mask = np.arange(len(pdf)) % 5 == 4
    history = sorted(pairs.pair_head_history(spark, data_dir).collect())
    assert [row.epoch for row in history] == list(range(1, 11))
    assert history[-1].loss < min(history[0].loss, math.log(3))
    for row in history:
        probabilities = softmax(
            build_design_matrix(pdf) @ np.reshape(row.weights, (3, 17)).T
        )
        losses, is_correct = (
            -np.log(probabilities[np.arange(len(pdf)), labels]),
            probabilities.argmax(axis=1) == labels,
        )
        expected = [
            metric[mask].mean()
            for mask in (~valid_mask, valid_mask)
            for metric in (losses, is_correct)
        ]
        assert list(row[2:]) == pytest.approx(expected)


def test_pair_text_classifier_meets_accuracy_threshold(spark, medium_dir):
    pdf = table(medium_dir, "sentence_pairs").set_index("pair_id")
    result = (
        pairs.pair_classifier_submission(spark, medium_dir)
        .toPandas()
        .set_index("pair_id")
    )
    assert sorted(result.index) == sorted(
        [*filter_labelled_train_rows(pdf).index, *pdf.index[pdf.dataset == "test"]]
    )
    valid_pdf = result[result.subset == "valid"]
    assert (
        result.prediction.isin([0, 1, 2]).all()
        and 0.14 < len(valid_pdf) / len(filter_labelled_train_rows(pdf)) < 0.26
    )
    assert (valid_pdf.prediction == pdf.label[valid_pdf.index]).mean() > 0.75


def test_edge_case_pairs_get_one_prediction_each(spark, awkward_dir):
    expected_sql = """SELECT pair_id, true FROM sentence_pairs
                WHERE dataset = 'test' OR dataset = 'train' AND label IN (0, 1, 2)"""
    checks_df = pairs.pair_classifier_submission(spark, awkward_dir).select(
        "pair_id", F.col("prediction").between(0, 2)
    )
    assert_same_rows(checks_df, run_sql(awkward_dir, expected_sql))


def test_submission_contains_only_test_ids_and_predictions(spark, tmp_path):
    examples = "".join(
        f"p{n},It rains,{['It rains', 'Maybe', 'Never'][n % 3]},en,English,{n % 3}\n"
        for n in range(90)
    )
    (tmp_path / "train.csv").write_text(
        f"id,premise,hypothesis,abv,language,label\n{examples}"
    )
    (tmp_path / "test.csv").write_text(
        "id,premise,hypothesis,abv,language\nt1,Il pleut,Jamais,fr,French\n"
    )
    (tmp_path / "english.csv").write_text(
        "id,p,h\nt1,[{'t': 'It rains'}],[{'t': 'Never'}]\n"
    )
    make_submission(
        spark,
        *(
            str(tmp_path / name)
            for name in ("train.csv", "test.csv", "english.csv", "out")
        ),
    )
    assert read_csv_output(tmp_path / "out" / "submission").to_dict("records") == [
        {"pair_id": "t1", "prediction": 2}
    ]
    assert read_csv_output(tmp_path / "out" / "metrics").set_index(
        "subset"
    ).accuracy.to_dict() == {"train": 1.0, "valid": 1.0}


def test_review_classifier_does_not_leak_validation_labels(spark, medium_dir, tmp_path):
    reviews_df = read_table(spark, medium_dir, "labelled_reviews")
    result = (
        classify_reviews(spark, reviews_df, str(tmp_path))
        .toPandas()
        .sort_values("review_id")
    )
    valid_pdf = result[result.subset == "valid"]
    accuracy = (valid_pdf.prediction == valid_pdf.true_label).mean()
    assert (
        len(result) == reviews_df.count()
        and 0.14 < len(valid_pdf) / result.true_label.count() < 0.26
        and accuracy > 0.85
    )
    assert read_csv_output(tmp_path / "metrics").set_index("subset").accuracy[
        "valid"
    ] == pytest.approx(accuracy)

    flipped_label = F.when(
        F.col("review_id").isin(valid_pdf.review_id.tolist()), 1 - F.col("true_label")
    )
    rerun_df = sentiment_plans.classify_reviews(
        reviews_df.withColumn("true_label", F.coalesce(flipped_label, "true_label"))
    )
    assert np.allclose(
        rerun_df.toPandas().sort_values("review_id").prob_positive, result.prob_positive
    )


def test_every_edge_case_review_gets_a_probability(spark, awkward_dir):
    result = sentiment.review_sentiment_classifier(spark, awkward_dir)
    checks_df = result.select(
        "review_id",
        F.col("subset") != "unlabelled",
        F.col("prob_positive").between(0, 1),
    )
    expected_sql = "SELECT review_id, coalesce(true_label IN (0, 1), false), true FROM labelled_reviews"
    assert_same_rows(checks_df, run_sql(awkward_dir, expected_sql))


def test_review_sentiment_model_generalizes_to_conclusions(spark, medium_dir):
    result = sentiment.learned_conclusion_sentiment(spark, medium_dir)
    scores = {row.page_id: row.prob_positive for row in result.collect()}
    polarities = {
        row["page_id"]: [n > 0 for n in evidence(row["conclusion"])]
        for row in ReferencePageQueries(medium_dir).conclusions
    }
    positive_mean, negative_mean = (
        np.mean([scores[page] for page in polarities if polarities[page] == polarity])
        for polarity in ([True, False], [False, True])
    )
    assert scores.keys() == polarities.keys() and positive_mean > negative_mean + 0.3


def test_mode_classifier_generalizes_to_unseen_machines(spark, medium_dir):
    result = sensors.milling_mode_classifier(spark, medium_dir).toPandas()
    expected = run_sql(
        medium_dir,
        f"SELECT reading_id, machine_id, mill_mode FROM ({sensors_sql.SENSOR_CLEAN})",
    )
    assert_same_rows(result.iloc[:, :3].itertuples(index=False), expected)
    valid_pdf, train_pdf = (
        result[result.subset == subset] for subset in ("valid", "train")
    )
    assert valid_pdf.machine_id.nunique() == result.machine_id.nunique() // 5
    assert set(valid_pdf.machine_id).isdisjoint(train_pdf.machine_id)
    assert (valid_pdf.prediction == valid_pdf.mill_mode).mean() > 0.75


def test_mode_classifier_is_robust_to_outliers_and_ignores_validation_labels(
    spark, medium_dir
):
    tables = (
        read_table(spark, medium_dir, name)
        for name in ("vibration_readings", "milling_modes")
    )
    spike = F.when(F.col("reading_id") % 997 == 0, 1e4).when(
        F.col("reading_id") % 997 == 1, 1e6
    )
    clean_df = sensor_plans.clean(sensor_plans.consolidate_landing_table(*tables))
    with_outliers_df = clean_df.withColumn("value_a", F.coalesce(spike, "value_a"))
    result = (
        sensor_plans.predict_modes(with_outliers_df)
        .toPandas()
        .sort_values("reading_id")
    )
    valid_pdf = result[result.subset == "valid"]
    assert (valid_pdf.prediction == valid_pdf.mill_mode).mean() > 0.75

    label_override = F.when(
        F.col("machine_id").isin(valid_pdf.machine_id.unique().tolist()), "other"
    )
    rerun_df = sensor_plans.predict_modes(
        with_outliers_df.withColumn(
            "mill_mode", F.coalesce(label_override, "mill_mode")
        )
    )
    assert list(rerun_df.toPandas().sort_values("reading_id").prediction) == list(
        result.prediction
    )
