"""Sentiment scoring and model comparison queries. Tables: journal_pages, labelled_reviews."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.functions.numbers import finite
from wardmill.functions.text import non_empty
from wardmill.jobs import sentiment as jobs
from wardmill.jobs.articles import save_conclusions
from wardmill.operators.distributions import density, histogram
from wardmill.operators.quantiles import box_summary
from wardmill.operators.rows import project
from wardmill.plans import articles, dashboard, sentiment
from wardmill.queries.articles import CHOSEN_JOURNALS, CHOSEN_TYPES
from wardmill.sources.csv import read_csv_inferred, write_csv
from wardmill.sources.tables import read_table, stream_table
from wardmill.sources.workspace import materialize, new_work_path, work_scope
from wardmill.streaming import texts as streams

# Article types or journals to include; None disables the filter.
Facet = Collection[str] | None


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_pages")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_reviews")


def _scored_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.scored_abstracts(
        articles.clean_abstracts(_read_pages(spark, data_dir))
    )


def _view_scores(
    spark: SparkSession, data_dir: str, types: Facet, journals: Facet
) -> DataFrame:
    return materialize(
        dashboard.view_scores(_scored_abstracts(spark, data_dir), types, journals)
    )


def _save_conclusion_scores(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    with work_scope(spark):
        source_path = new_work_path(spark, "conclusions")
        save_conclusions(spark, _read_pages(spark, data_dir), source_path)
        return jobs.score_conclusions(spark, source_path, target)


def conclusion_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' logits and probabilities for each conclusion, reading and writing CSV."""
    return _save_conclusion_scores(
        spark, data_dir, new_work_path(spark, "scores")
    ).drop("link", "term", "conclusion")


def conclusion_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predicted classes for each saved conclusion, with its position in the agreement tree."""
    scores_path = new_work_path(spark, "scores")
    _save_conclusion_scores(spark, data_dir, scores_path)
    return jobs.compare_on_conclusions(
        spark, scores_path, new_work_path(spark, "agreement")
    )


def conclusion_sentiment_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both models' predicted classes for the conclusions, grouped by search term."""
    return sentiment.classes_by_term(articles.conclusions(_read_pages(spark, data_dir)))


def abstract_sentiment_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each abstract's full text and its sentences containing the search term, and write the result as CSV."""
    return jobs.score_abstracts(
        spark, _read_pages(spark, data_dir), new_work_path(spark, "scores")
    )


def abstract_key_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-sentence extractive summary of each abstract, with abstract and summary sentiment scores."""
    return _scored_abstracts(spark, data_dir).select(
        "page_id", "summary", "abstract_score", "summary_score"
    )


def scored_abstract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a numbered table of abstracts, keyword sentences and summaries, with a score for each."""
    return jobs.save_scored_abstracts(
        spark, _read_pages(spark, data_dir), new_work_path(spark, "abstracts")
    )


def abstract_dashboard(
    spark: SparkSession,
    data_dir: str,
    types: Facet = CHOSEN_TYPES,
    journals: Facet = CHOSEN_JOURNALS,
) -> DataFrame:
    """Compute each view's score histogram, box plot and density from the saved table, filtered by type and journal."""
    source_path = new_work_path(spark, "abstracts")
    jobs.save_scored_abstracts(spark, _read_pages(spark, data_dir), source_path)
    return jobs.chart_abstracts(spark, source_path, types, journals)


def abstract_score_histogram(
    spark: SparkSession, data_dir: str, types: Facet = None, journals: Facet = None
) -> DataFrame:
    """Compute 20-bin score histograms for full abstracts, keyword sentences and summaries."""
    return histogram(_view_scores(spark, data_dir, types, journals), "score", ["view"])


def abstract_score_density(
    spark: SparkSession, data_dir: str, types: Facet = None, journals: Facet = None
) -> DataFrame:
    """Estimate score densities for a violin plot of full abstracts, keyword sentences and summaries."""
    return density(_view_scores(spark, data_dir, types, journals), "score", ["view"])


def abstract_score_box_summary(
    spark: SparkSession, data_dir: str, types: Facet = None, journals: Facet = None
) -> DataFrame:
    """Compute box plot statistics for the scores of full abstracts, keyword sentences and summaries."""
    return box_summary(
        _view_scores(spark, data_dir, types, journals), "score", ["view"]
    )


def reviews_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the free-text reviews through CSV using schema inference."""
    reviews_df = project(
        _read_reviews(spark, data_dir),
        "review_id",
        sentence=non_empty("sentence"),
        true_label="true_label",
        large_logit=finite("large_logit"),
    )
    source_path = new_work_path(spark, "reviews")
    write_csv(reviews_df, source_path)
    return read_csv_inferred(spark, source_path).select(
        *(F.col(name).cast(dtype) for name, dtype in reviews_df.dtypes)
    )


def compare_models_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review counts from CSV by true label, large model prediction and small model prediction."""
    source_path = new_work_path(spark, "reviews")
    write_csv(
        _read_reviews(spark, data_dir).select(
            "review_id", "true_label", "large_logit", "small_logit"
        ),
        source_path,
    )
    return jobs.compare_with_truth(spark, source_path)


def compare_model_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review counts and proportions by tone class, then by binary class."""
    return sentiment.agreement_between_models(_read_reviews(spark, data_dir))


def tone_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tone probabilities and predicted class."""
    return sentiment.tone_probabilities(_read_reviews(spark, data_dir))


def model_accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and cross-entropy loss of the two binary models."""
    return sentiment.evaluate_models(_read_reviews(spark, data_dir))


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of logits per binary model and true label."""
    return sentiment.score_distribution(_read_reviews(spark, data_dir))


def review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 80% of the labelled reviews and score every review."""
    return jobs.classify_reviews(
        spark, _read_reviews(spark, data_dir), new_work_path(spark, "reviews")
    ).drop("true_label")


def learned_conclusion_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled reviews and score every conclusion."""
    model = sentiment.fit_sentiment_classifier(_read_reviews(spark, data_dir))
    conclusions_df = materialize(
        articles.conclusions(_read_pages(spark, data_dir)).select(
            "page_id", "conclusion"
        )
    )
    return sentiment.predict_sentiment(conclusions_df, "conclusion", model)


def stream_review_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the final score for each review."""
    reviews_stream = stream_table(spark, data_dir, "labelled_reviews")
    return streams.review_scores(
        reviews_stream, new_work_path(spark, "stream")
    ).result()
