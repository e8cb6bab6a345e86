"""Queries that run the corpus operators with default settings on the tables in a data directory.

When an operator's output is as large as the corpus, its query returns counts and hashes of that output instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    pii,
    repeats,
    simhash,
    warc,
)
from wardmill.llm.pii_examples import generate_training_data
from wardmill.llm.pii_patterns import PATTERN_KINDS
from wardmill.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from wardmill.models.tokenizing import resolve_tokenizer_path
from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.tables import read_table
from wardmill.sources.workspace import new_work_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the ``RANK_FILE`` vocabulary from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training to evaluate language identification."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated passages of at least 400 bytes and a hash of the deduplicated text.

    ``n_shared_words`` counts the words in passages of over 50 words that also appear in another document, including
    passages too short to be removed. A passage repeated within the same document is counted once.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    n_shared_words = F.aggregate(
        "shared",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return repeats.with_repeated_spans(docs, shared_words=repeats.SHARED_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_shared_words.alias("n_shared_words"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token IDs and decoded text."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode(
        repartition_small_scan(_read_documents(spark, data_dir)), vocabulary
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the work directory and read each record back through the index."""
    pages_df = read_table(spark, data_dir, "pages")
    records_df = warc.write_archive(pages_df, new_work_path(spark, "archive")).fetch(
        pages_df
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report which passage matched."""
    return decontamination.with_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the regex matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagger = pii.train_tagger(generate_training_data(spark))
    pattern_matches = F.filter("pii_spans", lambda span: span.by_pattern)
    return pii.with_pii_spans(
        repartition_small_scan(_read_documents(spark, data_dir)), tagger
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag outliers as rejected, using models trained on two thirds of them."""
    docs = _read_documents(spark, data_dir)
    predictions_df = language.with_language(
        repartition_small_scan(docs),
        language.train_identifier(docs.filter(~is_held_out())),
    )
    held_out = is_held_out().alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, first and last base phrase positions, and maximum template coverage."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(findings["label"])), ",")

    base_findings = F.filter("findings", lambda finding: finding.kind == "base")
    return licenses.with_licenses(
        repartition_small_scan(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["first_word"]).alias("first_word"),
        F.array_max(base_findings["first_word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's propagated trust and distrust scores."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
