"""End-to-end sentence-pair job that builds a submission from the train, test and translation files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.jobs.scope import job
from wardmill.operators.features import SPLIT_SEED
from wardmill.operators.metrics import classification_metrics
from wardmill.operators.rows import union_tables, filter_equal, filter_facets
from wardmill.plans import pairs
from wardmill.sources.csv import Dialect, read_csv_typed, write_csv_concurrently
from wardmill.sources.storage import require_sources
from wardmill.sources.tables import SCHEMAS, write_parquet

TEST_SCHEMA = "pair_id string, premise string, hypothesis string, lang_abv string, lang_name string"
TRAIN_SCHEMA = f"{TEST_SCHEMA}, label int"


@job
def make_submission(
    spark: SparkSession,
    train: str,
    test: str,
    translations: str,
    target: str,
    seed: int = SPLIT_SEED,
    splittable: bool = False,
) -> DataFrame:
    """Train on the labelled pairs and predict labels for the test pairs.

    Writes three outputs under ``target``: ``submission``, training and validation ``metrics``, and Parquet
    ``predictions`` for all pairs. Returns the predictions. Set ``splittable`` only if no field contains a
    newline; it lets Spark split a large file across tasks.
    """
    require_sources(spark, train, test, translations)
    read = partial(read_csv_typed, spark, dialect=Dialect(line_breaks=not splittable))
    pairs_df = union_tables(
        read(train, TRAIN_SCHEMA).withColumn("dataset", F.lit("train")),
        read(test, TEST_SCHEMA).withColumn("dataset", F.lit("test")),
    )
    english_df = read(translations, SCHEMAS["pair_translations"])
    scored_df = write_parquet(
        pairs.classify_by_lexical_features(pairs_df, english_df, seed),
        f"{target}/predictions",
    )
    labelled_df = filter_facets(scored_df, {"subset": ["train", "valid"]})
    write_csv_concurrently(
        {
            f"{target}/metrics": classification_metrics(
                labelled_df, "label", "probabilities", ["subset"]
            ),
            f"{target}/submission": filter_equal(scored_df, subset="test").select(
                "pair_id", "prediction"
            ),
        }
    )
    return scored_df
