"""Streaming jobs that extract article conclusions and score review sentiment."""

from pyspark.sql import DataFrame

from wardmill.models.text import TextModel
from wardmill.plans import articles, sentiment
from wardmill.sources.keyed_table import KeyedTable
from wardmill.streaming.runner import LiveTable, append_rows, upsert_rows


def article_conclusions(
    pages: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest conclusion for each article URL, ignoring fetches that have none."""
    table = KeyedTable(
        f"{folder}/table",
        "link string, page_id bigint, conclusion string",
        ["link"],
        "page_id",
    )
    return upsert_rows(
        articles.conclusions(pages).drop("term"), table, folder, interval
    )


def review_scores(
    reviews: DataFrame,
    folder: str,
    model: TextModel = sentiment.BINARY_MODEL,
    interval: str | None = None,
) -> LiveTable:
    """Append a sentiment score for each incoming review."""
    return append_rows(sentiment.score_reviews(reviews, model), folder, interval)
