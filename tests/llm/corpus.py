"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Null, empty and blank texts, a null ID, a duplicate row, and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "a text without an id"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id, first text"),
    (9005, "ÜBER 中文 😀 \x00 one id, second text"),
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate text from random syllables, so long sequences are unlikely to repeat by chance."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_docs_df(spark, rows, id_column="doc_id", num_partitions=3):
    """Create a DataFrame from (id, text) rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
