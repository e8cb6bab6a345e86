"""Jobs that build CSV corpora from the Parquet table of crawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.jobs.scope import job
from wardmill.plans import articles, crawl
from wardmill.sources.csv import read_csv_typed, write_csv
from wardmill.sources.files import with_path_token, write_named_csv

# Result file names follow the pattern <prefix><search term>_<suffix>.
RESULT_FILE_PREFIX = "abstract_score_df_"


@job
def save_records(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Save one record per article page from the first site."""
    return write_csv(articles.article_records(pages).drop("term"), target)


@job
def save_conclusions(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Save the first site's articles that have a conclusion, ready for scoring."""
    return write_csv(articles.conclusions(pages), target)


@job
def save_abstracts(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    max_words: int = articles.MAX_ABSTRACT_WORDS,
) -> DataFrame:
    """Save the second site's articles with cleaned abstracts."""
    return write_csv(articles.clean_abstracts(pages, max_words).drop("term"), target)


@job
def save_search_corpus(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Save each search's result links joined to their stored articles, flagging those not yet fetched."""
    return write_csv(crawl.search_corpus(pages), target)


def save_results_by_term(results_df: DataFrame, folder: str) -> None:
    """Write rows to a new directory in CSV files named by ``term``, omitting that column from the output."""
    stem = F.concat(
        F.lit(RESULT_FILE_PREFIX), F.regexp_replace("term", "[^A-Za-z0-9]", "-")
    )
    write_named_csv(results_df.withColumn("term", stem), folder, stem="term")


def read_results(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all result files under ``folder``, adding a ``search_word`` column parsed from the file name."""
    df = read_csv_typed(spark, folder, schema, pattern=f"{RESULT_FILE_PREFIX}*.csv")
    return with_path_token(df, "search_word", "_", RESULT_FILE_PREFIX.count("_"))
