"""Text-to-text models for translation and summarization.

``TextGenerator`` and ``PhraseTable`` run pretrained models supplied by the caller. ``ExtractiveSummarizer`` needs
no pretrained weights: it selects sentences using statistics from the input corpus.
"""

import math
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmill.functions.numbers import is_finite, zero_if_null
from wardmill.functions.text import sentences, words, split_keeping_separators
from wardmill.models.text import apply_in_batches
from wardmill.operators.grouping import count_by
from wardmill.operators.joins import lookup_join
from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.workspace import materialize, ship_package


class Rewriter(Protocol):
    def rewrite(self, df: DataFrame) -> DataFrame:
        """Rewrite the ``text`` column, preserving nulls. The remaining columns must form a unique key."""


@dataclass(frozen=True)
class TextGenerator:
    """Wraps a Python text-to-text model. ``load()`` runs once per task and returns a batch prediction function."""

    load: Callable[[], Callable[[list[str]], list[str]]]
    batch_size: int = 16

    def rewrite(self, df: DataFrame) -> DataFrame:
        generated = apply_in_batches(
            F.col("text"), self.load, pa.string(), self.batch_size
        )
        return repartition_small_scan(df).withColumn("text", generated)


def _explode_segments(df: DataFrame, segments: Column) -> DataFrame:
    """Explode texts into segments (``piece``) and positions (``place``). A text with no segments keeps one row."""
    exploded = F.posexplode_outer(segments).alias("place", "piece")
    return df.select(
        *df.drop("text").columns, F.isnotnull("text").alias("has_text"), exploded
    )


def _concat_segments(segments: Column, sep: str) -> Column:
    """Concatenate a text's (``place``, ``piece``) structs by position. Return null if the original text was null."""
    return F.when(
        F.bool_or("has_text"), F.array_join(F.sort_array(segments)["piece"], sep)
    ).alias("text")


@dataclass(frozen=True)
class PhraseTable:
    """Translates each row according to its ``language`` by joining against a phrase table of any size.

    ``entries`` has columns ``lang_abv``, ``source_text``, ``target_text``, ``weight`` and ``phrase_id``. Each phrase
    uses its highest-weighted translation, with ties going to the latest entry. Segmentation maximizes word coverage,
    then likelihood, so it also handles scripts written without spaces. Unmatched text is passed through.
    """

    entries: DataFrame

    def rewrite(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        keys = df.drop("text").columns
        phrases = materialize(self._best_readings())
        max_sizes = phrases.groupBy("language").agg(
            F.max(F.size(split_keeping_separators("source"))).alias("longest")
        )
        tokenized = materialize(
            df.select(*keys, split_keeping_separators("text").alias("units"))
        )
        lookahead = F.transform(
            "units", lambda _, start: F.slice("units", start + 1, "longest")
        )
        ngrams = (
            lookup_join(tokenized, max_sizes, ["language"])
            .select(*keys, F.posexplode(lookahead).alias("start", "ahead"))
            .withColumn("size", F.explode(F.sequence(F.lit(1), F.size("ahead"))))
            .withColumn("source", F.array_join(F.slice("ahead", 1, "size"), ""))
        )
        match = F.struct(
            (F.col("start") + F.col("size")).alias("end"),
            "start",
            "weight",
            "target_text",
        )
        matches = lookup_join(ngrams, phrases, ["language", "source"]).select(
            *keys, match.alias("match")
        )

        @F.arrow_udf("string")
        def translate(units: pa.Array, match_lists: pa.Array) -> pa.Array:
            return pa.array(
                map(_apply_best_matches, units.to_pylist(), match_lists.to_pylist()),
                pa.string(),
            )

        by_text = tokenized.unionByName(matches, allowMissingColumns=True).groupBy(
            *keys
        )
        aggregated = by_text.agg(
            F.max("units").alias("units"),
            F.sort_array(F.collect_list("match")).alias("found"),
        )
        return aggregated.select(*keys, translate("units", "found").alias("text"))

    def _best_readings(self) -> DataFrame:
        is_non_empty = (F.col("source_text") != "") & (F.col("target_text") != "")
        valid_entries = self.entries.filter(
            is_non_empty & is_finite("weight") & (F.col("weight") > 0)
        )
        by_phrase = valid_entries.groupBy(
            F.col("lang_abv").alias("language"), F.col("source_text").alias("source")
        )
        best = by_phrase.agg(
            F.max(F.struct("weight", "phrase_id", "target_text")).alias("best")
        )
        return best.select("language", "source", "best.weight", "best.target_text")


def _apply_best_matches(units: list[str] | None, matches: list[dict]) -> str | None:
    """Substitute the best non-overlapping matches, chosen by weighted interval scheduling over end positions."""
    if units is None:
        return None
    # Each solution is (score, last match, previous solution). Scores increase with end position.
    ends, solutions = [0], [((0, 0.0), None, None)]
    for match in matches:
        previous = solutions[bisect_right(ends, match["start"]) - 1]
        n_words = sum(
            unit[0].isalpha() for unit in units[match["start"] : match["end"]]
        )
        score = previous[0][0] + n_words, previous[0][1] + math.log(match["weight"])
        if score > solutions[-1][0]:
            ends.append(match["end"])
            solutions.append((score, match, previous))

    reversed_segments, cursor = [], len(units)
    _, match, previous = solutions[-1]
    while match:
        reversed_segments += [
            "".join(units[match["end"] : cursor]),
            match["target_text"],
        ]
        cursor, (_, match, previous) = match["start"], previous
    segments = [
        segment
        for segment in ("".join(units[:cursor]), *reversed(reversed_segments))
        if segment
    ]
    space_flags = (
        left[-1].isalpha() and right[0].isalpha()
        for left, right in zip([" ", *segments], segments)
    )
    return "".join(
        " " * needs_space + segment
        for needs_space, segment in zip(space_flags, segments)
    )


@dataclass(frozen=True)
class ExtractiveSummarizer:
    """Keeps the ``n`` highest-scoring sentences of each text, in their original order.

    Sentences are scored by TF-IDF, which favors words that are frequent in the document and rare in the corpus.
    The input is read three times, so pass a plain scan to avoid recomputation.
    """

    n: int = 2

    def rewrite(self, df: DataFrame) -> DataFrame:
        keys = df.drop("text").columns
        candidate = F.struct(
            -F.col("score"), F.struct("place", "piece").alias("sentence")
        )
        top_sentences = F.slice(F.sort_array(F.collect_list(candidate)), 1, self.n)[
            "sentence"
        ]
        return (
            _score_sentences(df, keys)
            .groupBy(*keys)
            .agg(_concat_segments(top_sentences, " "))
        )


def _score_sentences(df: DataFrame, keys: list[str]) -> DataFrame:
    document_words = df.select(F.explode(F.array_distinct(words("text"))).alias("word"))
    sentence_words = (
        _explode_segments(df, sentences("text")).select(
            "*",
            F.posexplode_outer(F.array_distinct(words("piece"))).alias(
                "word_no", "word"
            ),
        )
        # Keep the sentence text only on its first word's row, so that just one copy is shuffled.
        .withColumn("piece", F.when(zero_if_null("word_no") == 0, F.col("piece")))
    )
    idf = F.log((df.count() + 1) / F.col("n_texts"))
    tf_idf = F.count("*").over(Window.partitionBy(*keys, "word")) * idf
    return (
        lookup_join(
            sentence_words,
            count_by(document_words, ["word"], n_texts="*"),
            ["word"],
            "left",
        )
        .repartition(*keys)
        # Integer sums are order-independent, so identical sentences tie exactly and the earliest is selected.
        .withColumn("weight", F.rint(tf_idf * 1e6).cast("bigint"))
        .groupBy(*keys, "has_text", "place")
        .agg(
            F.max("piece").alias("piece"),
            (zero_if_null(F.sum("weight")) / F.sqrt(F.count("*"))).alias("score"),
        )
    )
