"""Jobs for the claims files: A (procedures), B (stays), FB (private billing) and FBSTC (state-run billing).

Required columns are selected by header name, so the files may contain any number of extra columns.
Set ``splittable`` only if no field contains a newline; it lets Spark split a large file across tasks.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.jobs.scope import job
from wardmill.operators.joins import merge_left
from wardmill.operators.rows import union_tables
from wardmill.plans import claims
from wardmill.sources.csv import (
    Dialect,
    copy_tables,
    read_csv_by_header,
    read_csv_typed,
    write_csv,
)
from wardmill.sources.storage import require_sources
from wardmill.sources.tables import SCHEMAS
from wardmill.sources.workspace import materialize, materialize_concurrently

CODE_COLUMNS = {"A": "cdc_act", "B": "grg_ghm", "FB": "act_cod", "FBSTC": "act_cod"}

_SUMMARY_SCHEMA = (
    "eta_num string, rsa_num bigint, grg_ghm string, ent_mod int, ent_prv int"
)
_DATES_SCHEMA = "eta_num string, rsa_num bigint, ent_dat bigint"
_BILLING_SCHEMA = "eta_num string, act_cod string, act_nbr bigint"
EXTRACT_SCHEMA = (
    "cdc_act string, stay_key string, eta_num string, reg_name string, "
    "ent_dat bigint, ent_month int, ent_day int"
)


def _make_csv_reader(
    spark: SparkSession, splittable: bool
) -> Callable[[str, str], DataFrame]:
    return partial(
        read_csv_by_header, spark, dialect=Dialect(line_breaks=not splittable)
    )


def copy_claims(
    spark: SparkSession,
    source_template: str,
    target_template: str,
    names: Sequence[str] = tuple(CODE_COLUMNS),
    splittable: bool = False,
) -> DataFrame:
    """Copy the claims files to working storage and summarize the copies by table and facility.

    Both templates take a ``{name}`` placeholder. Files not listed in ``CODE_COLUMNS`` are summarized without codes.
    """
    copies = copy_tables(
        spark,
        source_template,
        target_template,
        names,
        Dialect(line_breaks=not splittable),
    )
    summaries = (
        claims.summarize_claims_file(df, CODE_COLUMNS.get(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in copies.items()
    )
    return union_tables(*summaries)


def facility_report(
    spark: SparkSession,
    acts: str,
    stays: str,
    state_run_billing: str,
    private_billing: str,
    code: str = claims.DEFAULT_PROCEDURE,
    double_counted: Sequence[str] = claims.DOUBLE_COUNTED_FACILITIES,
    splittable: bool = False,
) -> DataFrame:
    """Report stays, emergencies and the volume of one procedure per facility from the four claims files."""
    require_sources(spark, acts, stays, state_run_billing, private_billing)
    read = _make_csv_reader(spark, splittable)
    billing_dfs = (
        read(source, _BILLING_SCHEMA) for source in (state_run_billing, private_billing)
    )
    acts_df = read(acts, SCHEMAS["hospital_acts"])
    stays_df = read(stays, _SUMMARY_SCHEMA)
    return claims.facility_activity(
        acts_df, stays_df, claims.union_billing(*billing_dfs), code, double_counted
    )


@job
def save_act_extract(
    spark: SparkSession,
    acts: str,
    stays: str,
    target: str,
    dates: str | None = None,
    n_codes: int = claims.N_REPORTED_CODES,
    double_counted: Sequence[str] = claims.DOUBLE_COUNTED_FACILITIES,
    splittable: bool = False,
) -> DataFrame:
    """Save the records for the first ``n_codes`` procedure codes with their stay, region and admission date.

    Pass ``dates`` when admission dates are in a separate file (C) rather than the stays file.
    """
    require_sources(spark, acts, stays)
    read = _make_csv_reader(spark, splittable)
    acts_df = read(acts, SCHEMAS["hospital_acts"])
    stays_df = read(stays, _SUMMARY_SCHEMA if dates else SCHEMAS["hospital_stays"])
    acts_df, stays_df = materialize_concurrently([acts_df, stays_df])
    if dates:
        stays_df = materialize(
            merge_left(
                stays_df, materialize(read(dates, _DATES_SCHEMA)), claims.STAY_KEY
            )
        )
    return write_csv(
        claims.act_extract(acts_df, stays_df, n_codes, double_counted), target
    )


def regional_report(
    spark: SparkSession, extract: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Count the procedures in a saved extract by region and month."""
    return claims.extract_by_region_month(
        read_csv_typed(spark, extract, EXTRACT_SCHEMA), regions
    )
