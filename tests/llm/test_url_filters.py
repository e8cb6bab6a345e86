import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import largest_partition_share
from tests.llm.corpus import read_table_rows
from wardmill.llm import queries
from wardmill.llm.url_filters import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    compute_host_reputation,
    classify_urls,
    apply_url_rules,
)

PAGES_SCHEMA = "page_id long, url string, html string"
COARSE_PROPAGATION = PropagationConfig(tolerance=0.2)


def reference_rule_match(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    longest_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_match and longest_match.name,
        longest_match and longest_match.verdict,
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, None),
        "ftp://É.net/ES/\n://b/": ("É.net", "/ES/\n://b/", None, None),
        "://net/fr/": ("net", "/fr/", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_url_rules(
        spark.createDataFrame(list(expected), "string"), queries.URL_RULES, "value"
    ).collect()
    assert (
        {row[0]: row[1:] for row in actual}
        == expected
        == {url: reference_rule_match(url) for url in expected}
    )


def test_reputation_matches_forward_and_reverse_personalised_pagerank(
    spark, as_if_large
):
    rng = random.Random(0)
    weights = np.zeros((30, 30))
    for source in range(1, 30):
        weights[source, [0, rng.randrange(source)]] = rng.randint(1, 3)
    weights[3, 20] = 1
    edges = [
        (str(source), str(target), float(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    seeds = [("29", ALLOW), ("20", ALLOW), ("20", ALLOW), ("0", BLOCK)]
    propagation = PropagationConfig(damping=0.3, tolerance=0.002)
    actual = compute_host_reputation(
        spark.createDataFrame(edges, "source string, target string, weight double"),
        spark.createDataFrame(seeds, "host string, verdict string"),
        propagation,
    ).collect()
    for column, adjacency, seed_hosts in (
        ("trust", weights, [20, 29]),
        ("distrust", weights.T, [0]),
    ):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - propagation.damping * transitions.T,
            np.isin(range(30), seed_hosts),
        )
        scores = {int(row.host): row[column] for row in actual}
        assert [scores.get(host, 0) for host in range(30)] == pytest.approx(
            expected, abs=propagation.tolerance
        )


def compute_distrust(spark, links, blocked_hosts, propagation):
    edges = spark.createDataFrame(
        [(*link, 1.0) for link in links], "source string, target string, weight double"
    )
    seeds = spark.createDataFrame(
        [(host, BLOCK) for host in blocked_hosts], "host string, verdict string"
    )
    return {
        row.host: row.distrust
        for row in compute_host_reputation(edges, seeds, propagation).collect()
    }


def test_small_contributions_from_many_distant_seeds_accumulate(spark):
    chains = [["far", *(f"{chain}-{hop}" for hop in range(12))] for chain in range(50)]
    links = [link for chain in chains for link in zip(chain, chain[1:])]
    distrust = compute_distrust(
        spark, links, [chain[-1] for chain in chains], PropagationConfig()
    )
    assert distrust.get("far") == pytest.approx(50 * PropagationConfig.damping**12)


def test_propagation_continues_until_borderline_host_crosses_threshold(spark):
    # The host's distrust converges to 0.1 / 0.99 = 0.10101...
    propagation = PropagationConfig(damping=0.1, min_distrust=0.101005)
    distrust = compute_distrust(
        spark, [("near", "spam"), ("spam", "near")], ["spam"], propagation
    )
    assert distrust["near"] >= propagation.min_distrust


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    spam_link = "<p><A class='x' HREF = 'HTTPS://Spam.test/offer'>x</a>"
    pages = [
        (1, "http://spam.test/", None, BLOCK),
        (2, "http://farm.test/a", spam_link, BLOCK),
        (3, "http://farm.test/b", "", BLOCK),
        (3, "http://farm.test/b", "", BLOCK),
        (4, "http://farm.test/about/", "", ALLOW),
        (5, "http://good.test/", '<a href="//news.test">x</a>', ALLOW),
        (6, "http://news.test/", spam_link, ALLOW),
        (
            7,
            "http://bystander.test/",
            '<a href="/spam.test" data-href="//spam.test">x</a>',
            ALLOW,
        ),
        (8, "http://shop.listed.test/", "", BLOCK),
        (None, None, spam_link, ALLOW),
    ]
    conflicting_columns = {"host": F.lit(1), "trust": F.lit("x")}
    pages_df = spark.createDataFrame(
        pages, f"{PAGES_SCHEMA}, expected string"
    ).withColumns(conflicting_columns)
    rules = [
        UrlRule(BLOCK, "spam.test"),
        UrlRule(ALLOW, "good.test"),
        UrlRule(ALLOW, "farm.test", "/about/"),
    ]
    seeds = spark.createDataFrame(
        [("Listed.test", BLOCK)], "host string, verdict string"
    )
    actual = classify_urls(pages_df, rules, seeds, COARSE_PROPAGATION).collect()
    assert len(actual) == len(pages)
    assert [(row.page_id, row.verdict) for row in actual] == [
        (row.page_id, row.expected) for row in actual
    ]


def test_hot_host_avoids_partition_skew_and_html_column_is_pruned(
    spark, as_if_large, settings, tmp_path
):
    settings("spark.sql.adaptive.enabled", "false")
    url_expr = "concat('http://h', if(id % 2 = 0, 0, id), '.test/', id) AS url"
    spark.range(2000).selectExpr(
        "id", url_expr, "'' AS html", "map(1, id) AS extra"
    ).write.parquet(str(tmp_path / "pages"))
    classified_df = classify_urls(
        spark.read.parquet(str(tmp_path / "pages")),
        [],
        propagation=PropagationConfig(tolerance=0.9),
    )
    verdicts = classified_df.select("id", "verdict")
    assert "html#" not in verdicts._jdf.queryExecution().executedPlan().toString()
    assert verdicts.count() == 2000 and largest_partition_share(verdicts) < 0.35


def test_query_applies_rules_without_python_udfs(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    actual = {row.page_id: row for row in result.collect()}
    for page in read_table_rows(medium_dir, "pages"):
        row, (host, path, rule, verdict) = actual.pop(
            page["page_id"]
        ), reference_rule_match(page["url"])
        host_verdict = (
            BLOCK
            if row.distrust >= PropagationConfig.min_distrust
            and row.distrust > row.trust
            else ALLOW
        )
        assert row[1:5] == (host, path, rule, verdict or host_verdict)
    assert not actual


def test_empty_table(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA), [], propagation=COARSE_PROPAGATION
        ).collect()
        == []
    )
