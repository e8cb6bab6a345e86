"""Jobs for the semicolon-delimited epidemic data releases.

Set ``splittable`` only if no region name contains a newline; it lets Spark split a large file across tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs.scope import job
from wardmill.plans import epidemic
from wardmill.sources.csv import Dialect, read_csv_by_header, read_csv_typed, write_csv
from wardmill.sources.keyed_table import KeyedTable
from wardmill.sources.storage import require_sources
from wardmill.sources.tables import SCHEMAS

INCIDENCE_DIALECT = Dialect(sep=";", encoding="ISO-8859-1")
_PATIENTS_DIALECT = Dialect(sep=";", line_breaks=False)

# A file without release dates is treated as a single release, so the default date is arbitrary.
_DEFAULT_RELEASE_DATE = "1970-01-01"


def _read_patients(
    spark: SparkSession, source: str, published: str | None = _DEFAULT_RELEASE_DATE
) -> DataFrame:
    defaults = {"published": published} if published else {}
    return read_csv_by_header(
        spark, source, SCHEMAS["epidemic_patients"], _PATIENTS_DIALECT, defaults
    )


def load_incidence(
    spark: SparkSession,
    source: str,
    sep: str = INCIDENCE_DIALECT.sep,
    encoding: str = INCIDENCE_DIALECT.encoding,
    splittable: bool = False,
) -> DataFrame:
    """Read the regional incidence file and parse its day-first dates."""
    raw_df = read_csv_typed(
        spark,
        source,
        SCHEMAS["epidemic_incidence"],
        Dialect(sep, encoding, not splittable),
    )
    return epidemic.parse_incidence(raw_df)


@job
def save_daily_totals(spark: SparkSession, patients: str, target: str) -> DataFrame:
    """Save the national totals per day."""
    return write_csv(epidemic.daily_totals(_read_patients(spark, patients)), target)


@job
def save_named_regions(
    spark: SparkSession,
    patients: str,
    incidence: str,
    target: str,
    encoding: str = INCIDENCE_DIALECT.encoding,
    splittable: bool = False,
) -> DataFrame:
    """Save the latest counts per region and day, enriched with region names from the incidence file."""
    require_sources(spark, patients, incidence)
    incidence_df = load_incidence(
        spark, incidence, encoding=encoding, splittable=splittable
    )
    return write_csv(
        epidemic.counts_with_region_names(
            _read_patients(spark, patients), incidence_df
        ),
        target,
    )


def snapshot_table(folder: str) -> KeyedTable:
    """Return the snapshot table of the latest published counts per region, age group and day."""
    return KeyedTable(
        folder,
        SCHEMAS["epidemic_patients"],
        ["jour", "reg", "cl_age90"],
        version="published",
    )


def merge_release(
    spark: SparkSession, patients: str, table: str, published: str | None = None
) -> DataFrame:
    """Upsert a release into the snapshot table. The upsert is idempotent and handles out-of-order releases.

    ``published`` sets the release date for a file that has no ``published`` column.
    """
    snapshot = snapshot_table(table)
    snapshot.upsert(_read_patients(spark, patients, published))
    return snapshot.read(spark)
