"""Dashboard datasets for browsing scored abstracts and comparing model predictions on conclusions."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmill.functions.numbers import zero_if_null
from wardmill.functions.vectors import argmax
from wardmill.models.rewriting import ExtractiveSummarizer, Rewriter
from wardmill.models.text import TextModel, with_log_odds
from wardmill.operators.distributions import bin_counts, density, melt_finite
from wardmill.operators.grouping import hierarchy_counts
from wardmill.operators.joins import lookup_join
from wardmill.operators.ordered import with_row_index
from wardmill.operators.quantiles import box_summary
from wardmill.operators.rows import project
from wardmill.plans.articles import filter_by_facets
from wardmill.plans.sentiment import BINARY_MODEL, TONE_MODEL, score_abstract_views
from wardmill.sources.workspace import materialize

TEXT_COLUMNS = ("abstract", "group_sentences", "summary")
SCORE_COLUMNS = {
    "abstract": "abstract_score",
    "group": "group_score",
    "summary": "summary_score",
}
BINS = 20


def scored_abstracts(
    abstracts: DataFrame,
    summarizer: Rewriter = ExtractiveSummarizer(),
    model: TextModel = BINARY_MODEL,
) -> DataFrame:
    """Score each abstract, its keyword sentences and its summary. Rows are indexed from 0 in ``page_id`` order."""
    views = materialize(score_abstract_views(abstracts, model))
    summaries = summarizer.rewrite(
        project(views, "page_id", text="abstract")
    ).withColumnRenamed("text", "summary")
    indexed = with_row_index(views, ["page_id"]).join(summaries, "page_id")
    scored = with_log_odds(indexed, "summary_score", F.col("summary"), model)
    metadata_columns = (
        "row_index",
        "page_id",
        "term",
        "title",
        "link",
        "article_type",
        "journal",
    )
    return scored.select(*metadata_columns, *TEXT_COLUMNS, *SCORE_COLUMNS.values())


def view_scores(
    scored: DataFrame,
    types: Collection[str] | None = None,
    journals: Collection[str] | None = None,
) -> DataFrame:
    """Unpivot the filtered abstracts to one ``score`` row per abstract and ``view``, for histograms and box plots."""
    return melt_finite(
        filter_by_facets(scored, types, journals), [], SCORE_COLUMNS, "view", "score"
    )


def score_charts(
    scored: DataFrame,
    types: Collection[str] | None = None,
    journals: Collection[str] | None = None,
) -> DataFrame:
    """Return histogram, box plot and density curve data for the filtered abstracts, with one row per view."""
    filtered = materialize(
        filter_by_facets(scored, types, journals).select(*SCORE_COLUMNS.values())
    )
    scores = view_scores(filtered)
    bin_totals = (
        zero_if_null(F.sum(F.when(F.col("bin_no") == bin_no, F.col("n_values"))))
        for bin_no in range(BINS)
    )
    histograms = (
        bin_counts(scores, "score", ["view"], BINS)
        .groupBy("view")
        .agg(
            F.lit(filtered.count()).cast("bigint").alias("n_abstracts"),
            F.sum("n_values").alias("n_scores"),
            F.min("low").alias("min_score"),
            F.max("high").alias("max_score"),
            F.array(*bin_totals).alias("bin_counts"),
        )
    )
    curve = F.sort_array(F.collect_list(F.struct("point_no", "density")))["density"]
    curves = (
        density(scores, "score", ["view"]).groupBy("view").agg(curve.alias("densities"))
    )
    charts = histograms.join(box_summary(scores, "score", ["view"]), "view").join(
        curves, "view", "left"
    )
    return charts.withColumnRenamed("view", "score_view")


def with_classes(
    scores: DataFrame, models: Sequence[TextModel] = (BINARY_MODEL, TONE_MODEL)
) -> DataFrame:
    """Add ``<model>_class``, the argmax of the logits, to ``score_text`` output. Ties resolve to the lowest index."""
    logits = {
        model.name: F.array(*(f"{model.name}_logit_{label}" for label in model.labels))
        for model in models
    }
    return scores.withColumns(
        {f"{name}_class": argmax(values) for name, values in logits.items()}
    )


def agreement_hierarchy(predictions: DataFrame) -> DataFrame:
    """Count conclusions by tone class, and by binary class within each tone class."""
    return hierarchy_counts(predictions, ["tone_class", "binary_class"])


def with_agreement_path(predictions: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each conclusion's classes, its ``path`` in ``agreement_hierarchy``, and that path's counts and share."""
    tone_window = Window.partitionBy(F.substring_index("path", "/", 1))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("depth"))
    leaves = project(
        hierarchy.filter("depth = 2"),
        "path",
        n_tone=F.sum("n").over(tone_window),
        n_path="n",
        share=share,
    )
    base_columns = (
        "page_id",
        "binary_logit_negative",
        "tone_logit_positive",
        "binary_class",
        "tone_class",
    )
    joined = lookup_join(
        project(
            predictions,
            *base_columns,
            path=F.concat_ws("/", "tone_class", "binary_class"),
        ),
        leaves,
        ["path"],
    )
    return joined.select(*base_columns, *leaves.columns)
