"""Pure-Python reference implementations of the page queries, using a full element tree: slow, but easy to review."""

import fnmatch
import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from urllib.parse import quote_plus

import numpy as np
import pyarrow.parquet as pq

from wardmill.plans.articles import ABSTRACT_HEADINGS, NON_RESEARCH_TYPES


class Element:
    def __init__(self, tag="", attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element) and child.tag not in ("script", "style"):
                yield from child.walk()

    def find_all(self, tag, css_class=None, **attributes):
        return [
            node
            for node in self.walk()
            if isinstance(node, Element)
            and node.tag == tag
            and (
                css_class is None
                or fnmatch.filter(
                    (node.attributes.get("class") or "").split(), css_class
                )
            )
            and all(
                node.attributes.get(name) == value for name, value in attributes.items()
            )
        ]

    def text(self, sep=""):
        return sep.join(node for node in self.walk() if isinstance(node, str))

    def ancestors(self):
        return [self, *self.parent.ancestors()] if self.parent else []


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element()

    def handle_starttag(self, tag, attrs):
        self.current.children.append(Element(tag, attrs, self.current))
        if tag not in ("br", "meta", "img", "hr"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        self.handle_comment("")
        self.current = next(
            (node.parent for node in self.current.ancestors() if node.tag == tag),
            self.current,
        )

    def handle_comment(self, data):
        self.current.children.append(None)

    def handle_data(self, data):
        children = self.current.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def parse(html):
    builder = TreeBuilder()
    builder.feed((html or "").replace("<![odd[", "<!odd"))
    builder.close()
    return builder.root


def first_text(elements, sep="", default=None):
    return elements[0].text(sep) if elements else default


def joined(elements):
    return ",".join(element.text() for element in elements)


def hrefs(elements):
    return [
        element.attributes["href"]
        for element in elements
        if "href" in element.attributes
    ]


def evidence(text):
    counts = Counter(word.lower() for word in re.findall("[A-Za-z]+", text))
    return [
        float(sum(counts[w] for w in lexicon.split()))
        for lexicon in ("good better improved", "poor worse failed")
    ]


def softmax(logits):
    return [math.exp(logit) / sum(map(math.exp, logits)) for logit in logits]


def pick(rows, columns):
    return [tuple(row[name] for name in columns.split()) for row in rows]


def _extract_conclusion(tree):
    sections = tree.find_all("div", "abstractSection")
    if not sections:
        return "no conclusion"
    titles = [heading.text() for heading in sections[0].find_all("div", "sectionInfo")]
    matches = [title for title in titles if "conclusion" in title.lower()]
    return (
        sections[0].text("##").rpartition(f"##{matches[0]}##")[2].replace("##", " ")
        if matches
        else None
    )


def _extract_first_site_fields(tree):
    lines = [
        line.replace("##", "")
        for line in first_text(tree.find_all("div", "tocHeading"), "##", "").split("\n")
    ]
    _, article_type, article_field, *_ = [*lines, None, None]
    return {
        "title": first_text(tree.find_all("div", "*ContentTitle")),
        "journal": first_text(tree.find_all("cite")),
        "authors": joined(tree.find_all("a", "entryAuthor")),
        "article_type": article_type,
        "article_field": article_field,
        "article": first_text(tree.find_all("article", "article"), "##", "no article"),
        "conclusion": _extract_conclusion(tree),
    }


def _extract_second_site_fields(tree):
    def get_breadcrumb(element_id):
        text = first_text(tree.find_all("li", id=element_id))
        return text and " ".join(text.split())

    dates = [
        time.attributes
        for time in tree.find_all("time")[:1]
        if "datetime" in time.attributes
    ]
    bodies = tree.find_all("div", "article__teaser") + tree.find_all(
        "div", "c-article-section__content"
    )
    return {
        "pub_date": dates[0]["datetime"] or "" if dates else None,
        "article_type": get_breadcrumb("breadcrumb2"),
        "journal": get_breadcrumb("breadcrumb1"),
        "title": first_text(tree.find_all("h1", "c-article-title")),
        "authors": joined(tree.find_all("a", **{"data-test": "author-name"})),
        "abstract": first_text(bodies, "##"),
    }


def _strip_brackets(text):
    for opening, closing in ("[]", "()"):
        start = text.find(opening)
        end = text.rfind(closing)
        text = text[:start] + text[end + 1 :] if 0 <= start < end else text
    return text


class ReferencePageQueries:
    """Reference page queries. Each method named after a query returns that query's expected rows."""

    def __init__(self, data_dir):
        self.general = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
        pages = (
            pq.read_table(f"{data_dir}/journal_pages.parquet")
            .sort_by("page_id")
            .to_pylist()
        )
        self.articles = []
        self.searches = defaultdict(dict)
        for page in pages:
            tree = parse(page["html"])
            if page["kind"] == "article":
                fields = (
                    _extract_first_site_fields(tree)
                    if page["layout"] == 1
                    else _extract_second_site_fields(tree)
                )
                self.articles.append({**page, **fields, "link": page["url"]})
            elif page["layout"] in (1, 2) and (page["page_no"] or 0) >= 1:
                self.searches[page["search_id"]][page["page_no"]] = {
                    **page,
                    "links": self._links(page, tree),
                }
        self.records = [row for row in self.articles if row["layout"] == 1]
        self.conclusions = [
            row
            for row in self.records
            if row["conclusion"] not in (None, "no conclusion")
        ]
        self.abstracts = list(
            self._clean([row for row in self.articles if row["layout"] == 2])
        )

    @staticmethod
    def _links(page, tree):
        if page["layout"] == 1:
            paths = hrefs(tree.find_all("a", **{"class": "ref nowrap"}))
            return [
                "https://one.example" + href.replace("/full/", "/abs/")
                for href in paths
            ]
        return [
            "https://two.example" + href
            for href in hrefs(tree.find_all("a"))
            if "/articles/s" in href
        ]

    @staticmethod
    def _clean(rows):
        for row in rows:
            text = row["abstract"]
            if text is None:
                yield row
                continue
            for heading in ABSTRACT_HEADINGS:
                text = text.replace(f"{heading}##", "")
            text = text.replace("##", " ")
            if len(text.split()) <= 300:
                text = _strip_brackets(text.rstrip())
                sentences = [
                    sentence.strip()
                    for sentence in re.split(r"(?<=[.!?])\s+", text)
                    if sentence.strip()
                ]
                matches = [
                    sentence
                    for sentence in sentences
                    if row["term"].lower() in sentence.lower()
                ]
                yield {
                    **row,
                    "abstract": text,
                    "sentences": sentences,
                    "matches": matches,
                }

    def _stop_page(self, search_id):
        pages, page_no = self.searches[search_id], 2
        while page_no in pages and pages[page_no]["links"]:
            page_no += 1
        return page_no

    def search_result_links(self):
        for search_id, pages in self.searches.items():
            page_numbers = [n for n in sorted(pages) if n < self._stop_page(search_id)]
            links = [
                (page_no, link)
                for page_no in page_numbers
                for link in pages[page_no]["links"]
            ]
            yield from (
                (search_id, link_no, *entry) for link_no, entry in enumerate(links)
            )

    def crawl_next_pages(self):
        templates = {
            1: "https://one.example/action/doSearch?field1=AllField&text1=%s&AfterYear=%d&BeforeYear=%d&startPage=%d",
            2: "https://two.example/search?q=%s&order=relevance&date_range=%d-%d&page=%d",
        }
        for search_id, pages in self.searches.items():
            page_no = self._stop_page(search_id)
            latest = max(pages.values(), key=lambda page: page["page_id"])
            term = quote_plus(latest["term"], safe="*").replace("~", "%7E")
            if page_no not in pages:
                url = templates[latest["layout"]] % (
                    term,
                    latest["year_from"],
                    latest["year_to"],
                    page_no,
                )
                yield search_id, page_no, url

    def search_article_corpus(self):
        fetched = [row for row in self.articles if row["html"]]
        articles_by_link = {
            row["link"]: (row["page_id"], False, row["title"], row["authors"])
            for row in fetched
        }
        for search_id, link_no, _, link in self.search_result_links():
            yield search_id, link_no, link, *articles_by_link.get(
                link, (None, True, None, None)
            )

    def article_records(self):
        return pick(
            self.records,
            "page_id link title journal authors article_type article_field article conclusion",
        )

    def article_conclusions(self):
        return pick(self.conclusions, "page_id link term conclusion")

    def stream_article_conclusions(self):
        return pick(
            {row["link"]: row for row in self.conclusions}.values(),
            "link page_id conclusion",
        )

    def research_article_filter(self):
        research_articles = [
            row for row in self.records if row["article_type"] not in NON_RESEARCH_TYPES
        ]
        return pick(research_articles, "page_id link article_type journal")

    def clean_abstracts(self):
        return pick(
            self.abstracts,
            "page_id link pub_date article_type journal title authors abstract",
        )

    def article_facet_values(self):
        facets = {"type": "article_type", "journal": "journal"}
        counts = Counter(
            (facet, row[name])
            for row in self.abstracts
            for facet, name in facets.items()
        )
        return [
            (facet, value, n)
            for (facet, value), n in counts.items()
            if value is not None
        ]

    def article_facet_filter(self):
        types = ("articles", "review articles")
        journals = ("Velmarin Reports", "Drusolek Letters", "Plinovar Medicine")
        filtered_rows = [
            row
            for row in self.abstracts
            if row["article_type"] in types and row["journal"] in journals
        ]
        return pick(filtered_rows, "page_id article_type journal title link")

    def keyword_sentences(self):
        for row in self.abstracts:
            if row["abstract"] is not None:
                yield row["page_id"], row["term"], len(row["sentences"]), len(
                    row["matches"]
                ), " ".join(row["matches"])

    def search_term_from_file_name(self):
        return [
            (row["page_id"], re.sub("[^A-Za-z0-9]", "-", row["term"]))
            for row in self.articles
        ]

    def page_fields_by_selector(self):
        for page in self.general:
            tree = parse(page["html"])
            yield (
                page["page_id"],
                first_text(tree.find_all("title")),
                first_text(tree.find_all("h1")),
                joined(
                    a
                    for a in tree.find_all("a")
                    if any(node.tag == "nav" for node in a.ancestors())
                ),
                first_text(
                    tree.find_all("article") + tree.find_all("footer"),
                    default="no article",
                ),
                [href for href in hrefs(tree.find_all("a")) if href.startswith("/")],
            )

    def conclusion_sentiment_scores(self):
        for row in self.conclusions:
            pos, neg = evidence(row["conclusion"])
            yield row["page_id"], neg, pos, *softmax(
                [neg, pos]
            ), pos, neg, 0.5, *softmax([pos, neg, 0.5])

    def conclusion_sentiment_by_term(self):
        counts = Counter()
        totals = Counter(row["term"] for row in self.conclusions)
        for row in self.conclusions:
            pos, neg = evidence(row["conclusion"])
            tone = (
                "neutral"
                if pos == neg == 0
                else "positive" if pos >= neg else "negative"
            )
            counts[row["term"], tone, "positive" if pos > neg else "negative"] += 1
        return [(*key, n, n / totals[key[0]]) for key, n in counts.items()]

    def abstract_sentiment_views(self):
        def score_sentiment(text):
            pos, neg = evidence(text)
            return pos - neg

        for row in self.abstracts:
            if row["abstract"] is not None:
                group_score = (
                    score_sentiment(" ".join(row["matches"]))
                    if row["matches"]
                    else None
                )
                yield row["page_id"], row["article_type"], row[
                    "journal"
                ], score_sentiment(row["abstract"]), group_score

    def conclusion_model_agreement(self):
        counts = [
            (row["page_id"], *evidence(row["conclusion"])) for row in self.conclusions
        ]
        rows = [
            (page_id, n, p, int(p > n), 2 if p == n == 0 else int(n > p))
            for page_id, p, n in counts
        ]
        for row in rows:
            n_tone, n_path = (
                sum(other[start:] == row[start:] for other in rows) for start in (4, 3)
            )
            yield *row, f"{row[4]}/{row[3]}", n_tone, n_path, n_path / len(rows)

    def _scored_abstracts(self):
        def get_unique_words(text):
            return set(re.findall(r"[^\W\d_]+", text.lower()))

        abstracts = [row for row in self.abstracts if row["abstract"] is not None]
        doc_freq = Counter(
            word for row in abstracts for word in get_unique_words(row["abstract"])
        )
        idf = {word: math.log((len(abstracts) + 1) / n) for word, n in doc_freq.items()}
        for row in abstracts:
            sentence_words = [
                get_unique_words(sentence) for sentence in row["sentences"]
            ]
            sentence_freq = Counter(word for words in sentence_words for word in words)
            weights = {
                word: round(1e6 * n * idf[word]) for word, n in sentence_freq.items()
            }
            sentence_scores = [
                sum(map(weights.get, words)) / math.sqrt(len(words) or 1)
                for words in sentence_words
            ]
            top_indices = sorted(
                sorted(range(len(sentence_scores)), key=lambda i: -sentence_scores[i])[
                    :2
                ]
            )
            summary = " ".join(row["sentences"][i] for i in top_indices)
            texts = {
                "abstract": row["abstract"],
                "group": " ".join(row["matches"]),
                "summary": summary,
            }
            scores = {
                f"{view}_score": int(np.subtract(*evidence(text)))
                for view, text in texts.items()
            }
            yield row | texts | scores | (
                {} if row["matches"] else {"group_score": None}
            )

    def abstract_key_sentences(self):
        return pick(
            self._scored_abstracts(), "page_id summary abstract_score summary_score"
        )

    def scored_abstract_table(self):
        columns = "page_id term title link article_type journal abstract group summary"
        rows = pick(
            self._scored_abstracts(),
            f"{columns} abstract_score group_score summary_score",
        )
        return [(index, *row) for index, row in enumerate(rows)]

    def abstract_dashboard(self):
        ids = {row[0] for row in self.article_facet_filter()} & {
            row["page_id"] for row in self._scored_abstracts()
        }
        box_stats = {
            view: stats for view, *stats in self.abstract_score_box_summary(ids)
        }
        for view, scores in self._view_scores(ids):
            bins = [
                row[-1] for row in self.abstract_score_histogram(ids) if row[0] == view
            ]
            densities = [
                row[-1] for row in self.abstract_score_density(ids) if row[0] == view
            ]
            summary = (
                len(ids),
                len(scores),
                scores.min(),
                scores.max(),
                bins + [0] * (20 - len(bins)),
            )
            yield view, *summary, *box_stats[view], densities or None

    def _view_scores(self, page_ids):
        rows = [
            row
            for row in self._scored_abstracts()
            if page_ids is None or row["page_id"] in page_ids
        ]
        for view in ("abstract", "group", "summary"):
            if scores := [
                row[f"{view}_score"] for row in rows if row[f"{view}_score"] is not None
            ]:
                yield view, np.array(scores)

    def abstract_score_histogram(self, page_ids=None):
        for view, scores in self._view_scores(page_ids):
            min_score, score_range = int(scores.min()), int(np.ptp(scores))
            counts = Counter(
                min(20 * (int(score) - min_score) // (score_range or 1), 19)
                for score in scores
            )
            for i in range(20 if score_range else 1):
                yield view, i, min_score + i * score_range / 20, min_score + (
                    i + 1
                ) * score_range / 20, counts[i]

    def abstract_score_density(self, page_ids=None):
        for view, scores in self._view_scores(page_ids):
            bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
            for point_no, x in enumerate(
                np.linspace(scores.min(), scores.max(), 100 if np.ptp(scores) else 0)
            ):
                kernels = np.exp(-(((x - scores) / bandwidth) ** 2) / 2) / (
                    bandwidth * math.sqrt(2 * math.pi)
                )
                yield view, point_no, x, kernels.mean()

    def abstract_score_box_summary(self, page_ids=None):
        for view, scores in self._view_scores(page_ids):
            q1, q2, q3 = np.percentile(scores, [25, 50, 75])
            below = scores < q1 - 1.5 * (q3 - q1)
            above = scores > q3 + 1.5 * (q3 - q1)
            yield view, q1, q2, q3, scores[~below].min(), scores[
                ~above
            ].max(), below.sum(), above.sum()
