"""Derive crawl state from stored search result pages. This module makes no network requests.

Search results are paginated. They are read from page 1 up to the first subsequent page that is
missing or has no links; any pages after that are considered stale.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.urls import rewrite_link, search_url
from wardmill.operators.grouping import latest_by
from wardmill.operators.joins import lookup_join
from wardmill.operators.page_fields import Field, extract_fields, links_field
from wardmill.operators.rows import filter_equal, filter_facets, project
from wardmill.operators.running import total, with_running_aggregates
from wardmill.plans.articles import FIRST_LAYOUT, SECOND_LAYOUT
from wardmill.sources.workspace import materialize


@dataclass(frozen=True)
class SiteConfig:
    """Search URL template and article link extraction rules for a journal site."""

    host: str
    search_path: str
    link_selector: str
    link_rewrites: Mapping[str, str] = field(default_factory=dict)

    def article_links(self) -> Field:
        def to_absolute_urls(hrefs: Column) -> Column:
            return F.transform(
                hrefs, lambda href: rewrite_link(href, self.host, self.link_rewrites)
            )

        return links_field(self.link_selector).then(to_absolute_urls)

    def result_page(self, page_column: str) -> Column:
        template = self.host + self.search_path
        return search_url(
            template,
            term="term",
            year_from="year_from",
            year_to="year_to",
            page=page_column,
        )


SITES = {
    1: SiteConfig(
        "https://one.example",
        "/action/doSearch?field1=AllField&text1={term}&AfterYear={year_from}&BeforeYear={year_to}"
        "&startPage={page}",
        'a[class="ref nowrap"]',
        {"/full/": "/abs/"},
    ),
    2: SiteConfig(
        "https://two.example",
        "/search?q={term}&order=relevance&date_range={year_from}-{year_to}&page={page}",
        'a[href*="/articles/s"]',
    ),
}


def _by_layout(choices: Mapping[int, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("layout") == layout, value) for layout, value in choices.items())
    )


def _latest_result_pages(
    pages: DataFrame, sites: Mapping[int, SiteConfig]
) -> DataFrame:
    """Return the latest fetch of each result page with its ``links`` and their offset, ``links_before``.

    ``is_reached`` is true if all preceding pages from page 2 onward are stored and have links.
    """
    page_no = F.col("page_no")
    metadata_columns = [
        "search_id",
        "page_no",
        "page_id",
        "layout",
        "term",
        "year_from",
        "year_to",
    ]
    listings = filter_facets(pages, {"kind": ["listing"], "layout": sites}).filter(
        page_no >= 1
    )
    parsed = extract_fields(
        listings.select(*metadata_columns, "html"),
        {f"links_{layout}": site.article_links() for layout, site in sites.items()},
    )
    fetches = project(
        parsed,
        *metadata_columns,
        links=_by_layout({layout: F.col(f"links_{layout}") for layout in sites}),
    )
    latest_pages = materialize(latest_by(fetches, ["search_id", "page_no"], "page_id"))

    is_later_page_with_links = (page_no > 1) & (F.size("links") > 0)
    running_totals = {
        "links_before": total(F.size("links")),
        "filled_before": total(is_later_page_with_links.cast("int")),
    }
    pages_with_totals = with_running_aggregates(
        latest_pages, ["page_no"], ["search_id"], running_totals
    )
    return pages_with_totals.withColumn(
        "is_reached", F.col("filled_before") >= page_no - 2
    )


def result_links(
    pages: DataFrame,
    sites: Mapping[int, SiteConfig] = SITES,
    first_page_only: bool = False,
) -> DataFrame:
    """Return each search's article links with a zero-based ``link_no`` in result order. Duplicates are kept."""
    selected_pages = filter_equal(pages, page_no=1) if first_page_only else pages
    reachable_pages = _latest_result_pages(selected_pages, sites).filter("is_reached")
    links = reachable_pages.select(
        "search_id",
        "page_no",
        "links_before",
        F.posexplode("links").alias("place", "link"),
    )
    return links.select(
        "search_id",
        (F.col("links_before") + F.col("place")).alias("link_no"),
        "page_no",
        "link",
    )


def next_pages(pages: DataFrame, sites: Mapping[int, SiteConfig] = SITES) -> DataFrame:
    """Return the next page number and URL for each search that has not reached an empty page after page 1."""
    is_reached = F.col("is_reached")
    page_no = F.col("page_no")
    search_params = [
        F.max_by(name, "page_id").alias(name)
        for name in ("layout", "term", "year_from", "year_to")
    ]
    searches = (
        _latest_result_pages(pages, sites)
        .groupBy("search_id")
        .agg(
            (F.max(F.when(is_reached, page_no).otherwise(1)) + 1).alias("next_page"),
            F.bool_or(is_reached & (page_no > 1) & (F.size("links") == 0)).alias(
                "is_finished"
            ),
            *search_params,
        )
    )
    next_url = _by_layout(
        {layout: site.result_page("next_page") for layout, site in sites.items()}
    )
    return project(
        searches.filter(~F.col("is_finished")),
        "search_id",
        "next_page",
        next_url=next_url,
    )


def _latest_articles(pages: DataFrame) -> DataFrame:
    """Extract the title and authors from the latest non-empty fetch of each article URL."""
    names = ("title", "authors")
    article_pages = filter_equal(pages, kind="article").filter(F.col("html") != "")
    fields = {f"{name}_1": FIRST_LAYOUT[name] for name in names} | {
        f"{name}_2": SECOND_LAYOUT[name] for name in names
    }
    parsed = extract_fields(
        project(article_pages, "page_id", "layout", "html", link="url"), fields
    )
    field_exprs = {
        name: F.when(F.col("layout") == 1, F.col(f"{name}_1")).otherwise(
            F.col(f"{name}_2")
        )
        for name in names
    }
    return latest_by(
        project(parsed, "link", "page_id", **field_exprs), ["link"], "page_id"
    )


def search_corpus(
    pages: DataFrame, sites: Mapping[int, SiteConfig] = SITES
) -> DataFrame:
    """Left join result links to articles fetched by any search, flagging unmatched links as ``pending``."""
    joined = lookup_join(
        result_links(pages, sites), _latest_articles(pages), ["link"], "left"
    )
    is_pending = F.isnull("page_id").alias("pending")
    return joined.select(
        "search_id", "link_no", "link", "page_id", is_pending, "title", "authors"
    )
