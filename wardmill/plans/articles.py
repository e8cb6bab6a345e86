"""Extract article records from the stored pages of two journal sites, each with its own page layout."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.text import (
    filter_containing,
    normalize_space,
    sentences,
    strip_brackets,
    strip_headings,
    strip_trailing_space,
)
from wardmill.operators.grouping import distinct_values
from wardmill.operators.page_fields import (
    NODE_SEPARATOR,
    attribute_field,
    extract_fields,
    heading_line_field,
    joined_text_field,
    section_field,
    text_field,
)
from wardmill.operators.rows import (
    exclude_keys,
    filter_equal,
    filter_facets,
    filter_max_words,
)

NO_ARTICLE = "no article"
NO_CONCLUSION = "no conclusion"
MAX_ABSTRACT_WORDS = 300

# Section headings of structured abstracts, in removal order.
ABSTRACT_HEADINGS = (
    "Background",
    "Methods",
    "Results",
    "Conclusions",
    "Background/objectives",
    "Subjects/methods",
    "Conclusion",
    "Purpose",
    "Objectives",
    "Objective",
    "Aims",
    "Study design",
)

# Non-research article types on the first site, including all spelling variants.
NON_RESEARCH_TYPES = (
    "CORRESPONDENCE",
    "CASE REPORTS",
    "CASE REPORT",
    "Case Reports",
    "EDITORIALS",
    "Editorials",
    "EDITORIAL",
    "COMMENTS AND CONTROVERSIES",
    "Health Care Delivery",
    "ASCO SPECIAL ARTICLES",
    "REVIEW ARTICLES",
    "ERRATA",
    "ERRATUM",
    "ART OF ONCOLOGY",
    "COMMENTARY",
    "Commentary",
    "COMMENTARIES",
    "Special Series: Quality Care Symposium",
    "STATISTICS IN BRIEF",
    "Clinical Reviews",
    "CLINICAL REVIEWS",
    "DIAGNOSIS IN ONCOLOGY",
    "SPECIAL SERIES: ADVANCES IN THE MANAGEMENT OF GYNECOLOGIC CANCERS",
    "Guideline Summaries",
    "LETTERS TO THE EDITOR",
)

FIRST_LAYOUT = {
    "title": text_field("div.*ContentTitle"),
    "journal": text_field("cite"),
    "authors": joined_text_field("a.entryAuthor"),
    "article_type": heading_line_field("div.tocHeading", 1),
    "article_field": heading_line_field("div.tocHeading", 2),
    "article": text_field("article.article", sep=NODE_SEPARATOR, default=NO_ARTICLE),
    "conclusion": section_field(
        "div.abstractSection", "div.sectionInfo", "conclusion", default=NO_CONCLUSION
    ),
}

SECOND_LAYOUT = {
    "pub_date": attribute_field("time", "datetime"),
    "article_type": text_field("li#breadcrumb2").then(normalize_space),
    "journal": text_field("li#breadcrumb1").then(normalize_space),
    "title": text_field("h1.c-article-title"),
    "authors": joined_text_field("a[data-test=author-name]"),
    "abstract": text_field(
        "div.article__teaser", "div.c-article-section__content", sep=NODE_SEPARATOR
    ),
}


def _select_article_pages(pages: DataFrame, layout: int) -> DataFrame:
    articles = filter_equal(pages, kind="article", layout=layout)
    return articles.select("page_id", F.col("url").alias("link"), "term", "html")


def article_records(
    pages: DataFrame, fields: Sequence[str] = tuple(FIRST_LAYOUT)
) -> DataFrame:
    """Return ``page_id``, ``link``, ``term`` and the requested fields for each article page of the first site."""
    return extract_fields(
        _select_article_pages(pages, 1), {name: FIRST_LAYOUT[name] for name in fields}
    )


def conclusions(pages: DataFrame) -> DataFrame:
    """Extract conclusions from the first site's articles, dropping articles without one."""
    return article_records(pages, ["conclusion"]).filter(
        F.col("conclusion") != NO_CONCLUSION
    )


def filter_research_articles(
    records: DataFrame, excluded_types: Collection[str] = NON_RESEARCH_TYPES
) -> DataFrame:
    """Drop non-research articles such as editorials, letters and errata. Articles of unknown type are kept."""
    return exclude_keys(records, "article_type", excluded_types)


def clean_abstracts(
    pages: DataFrame, max_words: int = MAX_ABSTRACT_WORDS, greedy_brackets: bool = True
) -> DataFrame:
    """Extract the second site's articles and strip headings and bracketed text from their abstracts.

    Articles whose abstract exceeds ``max_words`` before bracket removal are dropped.
    """
    records = extract_fields(_select_article_pages(pages, 2), SECOND_LAYOUT)
    without_headings = records.withColumn(
        "abstract", strip_headings("abstract", ABSTRACT_HEADINGS, NODE_SEPARATOR)
    )
    within_limit = filter_max_words(without_headings, "abstract", max_words)
    return within_limit.withColumn(
        "abstract", strip_brackets(strip_trailing_space("abstract"), greedy_brackets)
    )


def facet_values(abstracts: DataFrame) -> DataFrame:
    """Return the distinct article types and journals with their article counts."""
    return distinct_values(
        abstracts, type="article_type", journal="journal"
    ).withColumnRenamed("n", "n_articles")


def filter_by_facets(
    abstracts: DataFrame,
    types: Collection[str] | None = None,
    journals: Collection[str] | None = None,
) -> DataFrame:
    """Filter abstracts by article type and journal. None disables a filter; an empty list matches no rows."""
    return filter_facets(abstracts, {"article_type": types, "journal": journals})


def with_keyword_sentences(abstracts: DataFrame) -> DataFrame:
    """Add ``n_sentences``, ``n_matches`` and ``group_sentences`` (the sentences containing the row's ``term``)."""
    return (
        abstracts.filter(F.col("abstract").isNotNull())
        .withColumn("_sentences", sentences("abstract"))
        .withColumn("_matches", filter_containing("_sentences", "term"))
        .withColumns(
            {
                "n_sentences": F.size("_sentences"),
                "n_matches": F.size("_matches"),
                "group_sentences": F.array_join("_matches", " "),
            }
        )
        .drop("_sentences", "_matches")
    )
