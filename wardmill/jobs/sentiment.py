"""Jobs that score stored texts and that train and compare sentiment models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs.scope import job
from wardmill.models.pretrained import load_pretrained_classifier
from wardmill.models.rewriting import ExtractiveSummarizer, Rewriter
from wardmill.models.text import TextModel, score_text
from wardmill.operators.rows import filter_equal
from wardmill.operators.sizing import repartition_small_scan
from wardmill.plans import articles, dashboard, sentiment
from wardmill.sources.csv import read_csv_by_header, read_csv_typed, write_csv
from wardmill.sources.workspace import materialize

CONCLUSIONS_SCHEMA = "page_id bigint, link string, term string, conclusion string"
SCORED_REVIEWS_SCHEMA = (
    "review_id bigint, true_label int, large_logit double, small_logit double"
)
SCORED_ABSTRACTS_SCHEMA = (
    "row_index bigint, page_id bigint, term string, title string, link string, article_type string, journal string, "
    "abstract string, group_sentences string, summary string, "
    "abstract_score double, group_score double, summary_score double"
)
_LOGITS_SCHEMA = (
    "page_id bigint, binary_logit_negative double, binary_logit_positive double, "
    "tone_logit_positive double, tone_logit_negative double, tone_logit_neutral double"
)


@job
def score_conclusions(
    spark: SparkSession,
    source: str,
    target: str,
    models: Sequence[TextModel] = (sentiment.BINARY_MODEL, sentiment.TONE_MODEL),
) -> DataFrame:
    """Score the stored conclusions, adding logit and probability columns for each model and label."""
    conclusions = read_csv_typed(spark, source, CONCLUSIONS_SCHEMA)
    return write_csv(
        score_text(repartition_small_scan(conclusions), "conclusion", models), target
    )


def score_with_pretrained(
    spark: SparkSession, source: str, target: str, model_folders: Sequence[str]
) -> DataFrame:
    """Score the stored conclusions with exported transformer models, using GPUs if allocated to the tasks."""
    return score_conclusions(
        spark,
        source,
        target,
        [load_pretrained_classifier(folder) for folder in model_folders],
    )


@job
def score_abstracts(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    model: TextModel = sentiment.BINARY_MODEL,
) -> DataFrame:
    """Write sentiment scores for each full abstract and for the sentences that mention its search term."""
    scored = sentiment.score_abstract_views(articles.clean_abstracts(pages), model)
    return write_csv(
        scored.select(
            "page_id", "article_type", "journal", "abstract_score", "group_score"
        ),
        target,
    )


@job
def save_scored_abstracts(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    summarizer: Rewriter = ExtractiveSummarizer(),
    model: TextModel = sentiment.BINARY_MODEL,
) -> DataFrame:
    """Write a row-indexed table of abstracts, keyword sentences and summaries, with a score for each."""
    return write_csv(
        dashboard.scored_abstracts(articles.clean_abstracts(pages), summarizer, model),
        target,
    )


def look_up_abstract(spark: SparkSession, source: str, row_index: int) -> DataFrame:
    """Return the abstract, keyword sentences and summary at ``row_index`` in the stored table."""
    abstracts = read_csv_typed(spark, source, SCORED_ABSTRACTS_SCHEMA)
    return filter_equal(abstracts, row_index=row_index).select(*dashboard.TEXT_COLUMNS)


def chart_abstracts(
    spark: SparkSession,
    source: str,
    types: Sequence[str] | None = None,
    journals: Sequence[str] | None = None,
) -> DataFrame:
    """Build score charts for each view of the stored abstracts, filtered by article type and journal."""
    return dashboard.score_charts(
        read_csv_typed(spark, source, SCORED_ABSTRACTS_SCHEMA), types, journals
    )


@job
def compare_on_conclusions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the two models' agreement ``tree`` and the predicted ``classes`` of each scored conclusion."""
    classified = materialize(
        dashboard.with_classes(read_csv_by_header(spark, source, _LOGITS_SCHEMA))
    )
    tree = write_csv(dashboard.agreement_hierarchy(classified), f"{target}/tree")
    return write_csv(
        dashboard.with_agreement_path(classified, tree), f"{target}/classes"
    )


def compare_with_truth(spark: SparkSession, source: str) -> DataFrame:
    """Count agreement between the two binary models and the ground truth in a file of scored reviews."""
    return sentiment.agreement_with_truth(
        read_csv_typed(spark, source, SCORED_REVIEWS_SCHEMA)
    )


@job
def classify_reviews(spark: SparkSession, reviews: DataFrame, target: str) -> DataFrame:
    """Train on the labelled reviews, then write all ``predictions`` and the ``metrics`` per subset."""
    predictions = write_csv(
        sentiment.classify_reviews(reviews), f"{target}/predictions"
    )
    write_csv(sentiment.classifier_report(predictions), f"{target}/metrics")
    return predictions
