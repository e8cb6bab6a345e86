"""URL filtering: allow or block pages using rules, falling back to host reputation.

Trust propagates from trusted hosts along links as personalised PageRank (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates in reverse, from blocked hosts to the hosts that link to them (Krishnan and
Raj, "Web Spam Detection with Anti-Trust Rank", 2006). This module uses only DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.llm.texts import pack_columns, unpack_columns
from wardmill.operators.joins import lookup_join
from wardmill.sources.workspace import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

_DECIMALS = 9

# Aggregate the per-hop score deltas once this many have accumulated, to keep query plans small.
_HOPS_PER_AGGREGATION = 8

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and host blocking.

    Each seed starts with a mass of 1, and each hop propagates a ``damping`` fraction of the incoming mass. Iteration
    stops once the residual mass across all seeds is below ``tolerance`` and cannot change any verdict. A host and
    its parent domain are linked in both directions with weight ``domain_weight``, where a hyperlink has weight 1.
    A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.65
    tolerance: float = 0.01
    domain_weight: float = 0.25
    min_distrust: float = 0.2

    def __post_init__(self):
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping={self.damping} must be at least 0 and below 1, or the scores never settle."
            )

    def blocks(self, trust: Column, distrust: Column) -> Column:
        return (distrust >= self.min_distrust) & (distrust > trust)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the name and verdict of the longest matching rule as ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows it, up to any query or fragment.
    Both are empty if the URL is null or has no ``://``. Block rules take precedence among matches of equal length.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url_col, _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        best_match = best_match.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed_pages.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Classify pages by URL rule, falling back to host reputation when no rule matches.

    Adds the ``apply_url_rules`` columns and the host's ``trust`` and ``distrust``, replacing existing columns with
    the same names. Every row gets a verdict, including duplicates.

    A host is a seed if the rules allow, or block, more than half of its pages. ``seeds`` supplies additional seeds
    as a table of ``host`` and ``verdict`` of any size. Unless a rule applies, pages with no host or no distrust are
    allowed. Null HTML is treated as having no links.
    """
    labelled_pages = apply_url_rules(
        pack_columns(pages, url=F.col(url_col), html=F.col(html_col)), rules
    )

    def score_hosts() -> DataFrame:
        rates = {
            verdict: F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))
            for verdict in (ALLOW, BLOCK)
        }
        majority_verdict = F.when(rates[ALLOW] > 0.5, ALLOW).when(
            rates[BLOCK] > 0.5, BLOCK
        )
        pages_with_host = labelled_pages.filter(F.col("host") != "")
        hosts = materialize(
            pages_with_host.groupBy("host").agg(majority_verdict.alias("verdict"))
        )
        hosts = (
            hosts
            if seeds is None
            else hosts.union(seeds.select(_ascii_lower(F.col("host")), "verdict"))
        )
        return compute_host_reputation(
            build_host_edges(pages_with_host, hosts, propagation.domain_weight),
            hosts.dropna(),
            propagation,
        )

    scored_pages = lookup_join(
        labelled_pages,
        materialize_result(pages.sparkSession, score_hosts),
        ["host"],
        "left",
        ["path"],
    )
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    host_verdict = F.when(propagation.blocks(trust, distrust), BLOCK).otherwise(ALLOW)
    rule_cols = {name: F.col(name) for name in ("host", "path", "rule")}
    return unpack_columns(
        scored_pages,
        pages,
        **rule_cols,
        verdict=F.coalesce("verdict", host_verdict),
        trust=trust,
        distrust=distrust,
    )


def build_host_edges(
    pages: DataFrame, hosts: DataFrame, domain_weight: float
) -> DataFrame:
    """Build the host graph as an edge list of ``source``, ``target`` and ``weight``.

    Hyperlinks from one host to another are deduplicated into a single edge of weight 1. Each of ``hosts`` is also
    linked to and from its parent domain with ``domain_weight``, recursively, excluding the top-level domain.
    """
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)))
    ).alias("target")
    links = pages.select("host", targets).select(
        "host", _ascii_lower(F.col("target")), F.lit(1.0)
    )
    labels = F.split("host", r"\.")
    subdomains = hosts.filter(
        (F.size(labels) > 2) & ~F.col("host").rlike(r"^[0-9.:]+$")
    )
    child, parent = (
        F.expr(f"substring_index(host, '.', {count})")
        for count in ("-depth", "1 - depth")
    )
    domain_levels = subdomains.withColumn(
        "depth", F.explode(F.sequence(F.lit(3), F.size(labels)))
    )
    edges = links.toDF("source", "target", "weight")
    for endpoints in ((child, parent), (parent, child)):
        edges = edges.union(
            domain_levels.select(*endpoints, F.lit(float(domain_weight)))
        )
    valid_edges = edges.filter(
        (F.col("source") != F.col("target")) & (F.col("weight") > 0)
    )
    return valid_edges.groupBy("source", "target").agg(F.max("weight").alias("weight"))


def compute_host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for each host reached from a seed, rounded to nine decimals.

    Each score is unnormalised personalised PageRank: a sum of per-hop deltas, starting from a mass of 1 on each seed.
    Scores therefore stay comparable as the graph grows. Both are computed in the same jobs, and every delta is
    materialised.

    The bound on a host's remaining gain uses the total mass of the latest delta, since many small contributions may
    converge on one host. If there is a tie, iteration continues until that bound rounds to zero.
    """
    forward = F.struct(
        F.lit(ALLOW).alias("verdict"),
        F.col("source").alias("host"),
        F.col("target").alias("next"),
    )
    backward = F.struct(
        F.lit(BLOCK).alias("verdict"),
        F.col("target").alias("host"),
        F.col("source").alias("next"),
    )
    directed_edges = materialize(edges).select(
        F.inline(F.array(forward, backward)), "weight"
    )
    keys = ["verdict", "host"]
    edges_with_totals = lookup_join(
        directed_edges,
        directed_edges.groupBy(*keys).agg(F.sum("weight").alias("total")),
        keys,
    )
    transition_weight = propagation.damping * F.col("weight") / F.col("total")
    transitions = materialize(
        edges_with_totals.select(*keys, "next", transition_weight.alias("share"))
    )

    deltas = [
        materialize(seeds.select(*keys).distinct().withColumn("mass", F.lit(1.0)))
    ]
    residual_factor = propagation.damping / (1 - propagation.damping)
    while True:
        contributions = lookup_join(transitions, deltas[-1], keys).groupBy(
            "verdict", F.col("next").alias("host")
        )
        delta = materialize(
            contributions.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
        )
        residuals = [
            (mass or 0.0) * residual_factor
            for mass in delta.agg(_sum_mass(ALLOW), _sum_mass(BLOCK)).first()
        ]
        scores = _aggregate_scores([*deltas, delta])
        if round(max(residuals), _DECIMALS) == 0:
            return scores
        if max(residuals) < propagation.tolerance and _verdicts_are_stable(
            scores, *residuals, propagation
        ):
            return scores
        if len(deltas) == _HOPS_PER_AGGREGATION:
            deltas = [
                materialize(
                    reduce(DataFrame.union, deltas)
                    .groupBy(*keys)
                    .agg(F.sum("mass").alias("mass"))
                )
            ]
        deltas.append(delta)


def _sum_mass(verdict: str) -> Column:
    return F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0))


def _aggregate_scores(deltas: Sequence[DataFrame]) -> DataFrame:
    trust, distrust = (
        F.round(_sum_mass(verdict), _DECIMALS) for verdict in (ALLOW, BLOCK)
    )
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )


def _verdicts_are_stable(
    scores: DataFrame,
    residual_trust: float,
    residual_distrust: float,
    propagation: PropagationConfig,
) -> bool:
    """Check that no host, including unreached ones, would change verdict if it received all the residual mass."""
    trust = F.col("trust")
    distrust = F.col("distrust")
    can_change = propagation.blocks(
        trust, distrust + residual_distrust
    ) != propagation.blocks(trust + residual_trust, distrust)
    return (
        residual_distrust < propagation.min_distrust
        and scores.filter(can_change).isEmpty()
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
