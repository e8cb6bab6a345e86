"""Declared schemas and batch and streaming readers for the landing tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from wardmill.sources.storage import safe_overwrite_writer, require_sources

SCHEMAS = {
    "vibration_readings": (
        "reading_id bigint, machine_id bigint, feed string, ts timestamp_ntz, "
        "value_a double, value_b double, value_c double, value_d double"
    ),
    "milling_modes": (
        "change_id bigint, machine_id bigint, debut_prog_mode timestamp_ntz, "
        "programme string, mill_mode string"
    ),
    "hospital_stays": (
        "eta_num string, rsa_num bigint, grg_ghm string, ent_mod int, ent_prv int, ent_dat bigint"
    ),
    "hospital_acts": "eta_num string, rsa_num bigint, cdc_act string, nbr_exe_act bigint",
    "outpatient_billing": "eta_num string, sector string, act_cod string, act_nbr bigint",
    "epidemic_patients": (
        "reg bigint, cl_age90 int, jour date, hosp bigint, rea bigint, dc bigint, published date"
    ),
    "epidemic_incidence": "jour string, nom_reg string, num_reg bigint, incid_rea bigint",
    "journal_pages": (
        "page_id bigint, url string, html string, layout int, kind string, "
        "search_id bigint, term string, year_from int, year_to int, page_no int"
    ),
    "labelled_reviews": (
        "review_id bigint, sentence string, label_name string, true_label int, "
        "large_logit double, small_logit double, tone_logits array<double>"
    ),
    "sentence_pairs": (
        "pair_id string, dataset string, premise string, hypothesis string, "
        "lang_abv string, lang_name string, label int, encoder_vector array<float>"
    ),
    "pair_translations": "pair_id string, en_premise string, en_hypothesis string",
    "translation_phrases": "phrase_id bigint, lang_abv string, source_text string, target_text string, weight double",
    "stock_prices": (
        "ticker string, price_date string, open_price string, high_price string, "
        "low_price string, close_price string, volume string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}


def read_parquet(spark: SparkSession, uri: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the declared schema of table ``name``."""
    require_sources(spark, uri)
    return spark.read.schema(SCHEMAS[name]).parquet(uri)


def stream_parquet(
    spark: SparkSession, uri: str, name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Stream Parquet files using the schema of table ``name``, at most ``files_per_batch`` per micro-batch."""
    require_sources(spark, uri)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Raise maxFileAge so old files are not skipped. Streams accept a single file only as a glob pattern.
    path = uri.rstrip("/")
    return reader.option("maxFileAge", "36500d").parquet(
        re.sub(r"(\w)$", r"[\1]", path)
    )


def write_parquet(df: DataFrame, uri: str) -> DataFrame:
    """Overwrite the Parquet folder ``uri`` and return a scan of the written data."""
    safe_overwrite_writer(df, uri).parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", name)
