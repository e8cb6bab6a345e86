"""Queries that build article corpora from stored pages. Tables: journal_pages, pages."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs import articles as jobs
from wardmill.operators.page_fields import (
    extract_fields,
    joined_text_field,
    links_field,
    text_field,
)
from wardmill.operators.rows import filter_equal
from wardmill.plans import articles, crawl
from wardmill.sources.tables import read_table, stream_table
from wardmill.sources.workspace import new_work_path
from wardmill.streaming import texts as streams

CHOSEN_TYPES = ("articles", "review articles")
CHOSEN_JOURNALS = ("Velmarin Reports", "Drusolek Letters", "Plinovar Medicine")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_pages")


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's article links in the order they appear in the results."""
    return crawl.result_links(_read_pages(spark, data_dir))


def crawl_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next result page to fetch for each unfinished search."""
    return crawl.next_pages(_read_pages(spark, data_dir))


def search_article_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join result links to stored articles, mark unmatched links as pending and save as CSV."""
    return jobs.save_search_corpus(
        spark, _read_pages(spark, data_dir), new_work_path(spark, "corpus")
    )


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all fields from the first site's article pages and save them as CSV."""
    return jobs.save_records(
        spark, _read_pages(spark, data_dir), new_work_path(spark, "records")
    )


def article_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first site's articles that have a conclusion and save them as CSV."""
    return jobs.save_conclusions(
        spark, _read_pages(spark, data_dir), new_work_path(spark, "conclusions")
    )


def research_article_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first site's articles, excluding editorials, letters and errata."""
    records = articles.article_records(
        _read_pages(spark, data_dir), ["article_type", "journal"]
    )
    return articles.filter_research_articles(records).drop("term")


def clean_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the abstracts of the second site's articles and save the articles as CSV."""
    return jobs.save_abstracts(
        spark, _read_pages(spark, data_dir), new_work_path(spark, "abstracts")
    )


def article_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abstracts for each value of the article type and journal facets."""
    return articles.facet_values(articles.clean_abstracts(_read_pages(spark, data_dir)))


def article_facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter abstracts to the selected article types and journals."""
    abstracts = articles.clean_abstracts(_read_pages(spark, data_dir))
    filtered = articles.filter_by_facets(abstracts, CHOSEN_TYPES, CHOSEN_JOURNALS)
    return filtered.select("page_id", "article_type", "journal", "title", "link")


def keyword_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sentences of each abstract that contain its search term."""
    with_sentences = articles.with_keyword_sentences(
        articles.clean_abstracts(_read_pages(spark, data_dir))
    )
    return with_sentences.select(
        "page_id", "term", "n_sentences", "n_matches", "group_sentences"
    )


def search_term_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's search term from the name of its result file."""
    results = filter_equal(_read_pages(spark, data_dir), kind="article").select(
        "page_id", "url", "term"
    )
    results_dir = new_work_path(spark, "results")
    jobs.save_results_by_term(results, results_dir)
    return jobs.read_results(spark, results_dir, "page_id bigint, url string").drop(
        "url"
    )


def page_fields_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, heading, menu, body and internal links from generic web pages."""
    fields = {
        "title": text_field("title"),
        "heading": text_field("h1"),
        "menu": joined_text_field("nav a"),
        "body": text_field("article", "footer", default=articles.NO_ARTICLE),
        "links": links_field("a", pattern="^/"),
    }
    return extract_fields(
        read_table(spark, data_dir, "pages").select("page_id", "html"), fields
    )


def stream_article_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the latest conclusion per article URL."""
    pages = stream_table(spark, data_dir, "journal_pages")
    return streams.article_conclusions(pages, new_work_path(spark, "stream")).result()
