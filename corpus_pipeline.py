"""From raw documents to token ids for training: keep known languages, deduplicate, decontaminate, mask, encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns. IDs may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill import build_session
from wardmill.llm import bpe, decontamination, language, pii, simhash
from wardmill.llm.pii_examples import generate_training_data
from wardmill.llm.queries import is_held_out, load_multilingual_vocabulary
from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.tables import read_table
from wardmill.sources.workspace import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop texts with no known language or no letters."""
    return language.drop_rejected(
        repartition_small_scan(docs),
        language.train_identifier(docs.filter(~is_held_out())),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, verbatim or with different numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``, leaving it unchanged where the text is null."""
    masked_df = pii.mask_pii(
        repartition_small_scan(docs), pii.train_tagger(generate_training_data(spark))
    )
    return masked_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode to the original text. Null text yields no tokens."""
    vocabulary = load_multilingual_vocabulary()
    round_trip_matches = F.col("decoded") == F.coalesce("text", F.lit("")).cast(
        "binary"
    )
    return bpe.round_trip(repartition_small_scan(docs), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        round_trip_matches.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_masking", mask_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage is materialized as Parquet in the shared working directory, so losing an executor only recomputes
    part of one stage. A stage's files are deleted as soon as the next stage completes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
