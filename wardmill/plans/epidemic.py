"""Epidemic patient counts, released daily per region and age group and revised by later releases."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.dates import parse_date
from wardmill.functions.numbers import ratio
from wardmill.functions.text import non_empty
from wardmill.operators.grouping import latest_by, sum_by
from wardmill.operators.joins import lookup_dimension
from wardmill.operators.rows import filter_equal, filter_facets, project
from wardmill.operators.series import series_by_group, stack_series

ALL_AGES = 0

# Hospitalized patients, intensive care (ICU) patients, and cumulative deaths.
COUNT_COLUMNS = ("hosp", "rea", "dc")


def filter_all_ages(patients: DataFrame) -> DataFrame:
    return filter_equal(patients, cl_age90=ALL_AGES).select(
        "reg", "jour", *COUNT_COLUMNS, "published"
    )


def latest_counts(patients: DataFrame) -> DataFrame:
    """Return the latest published all-ages counts per region and day. A revision replaces the entire row."""
    return latest_by(filter_all_ages(patients), ["reg", "jour"], "published").drop(
        "published"
    )


def daily_totals(patients: DataFrame) -> DataFrame:
    """Compute daily national totals and the ratio of hospitalized patients to ICU patients."""
    totals = sum_by(
        latest_counts(patients), ["jour"], **{name: name for name in COUNT_COLUMNS}
    )
    return totals.withColumn("hosp_per_rea", ratio("hosp", "rea"))


def parse_incidence(incidence: DataFrame) -> DataFrame:
    """Parse dates in the incidence data. Invalid dates and empty region names become null."""
    return incidence.withColumns(
        {"jour": parse_date("jour", "dd/MM/yyyy"), "nom_reg": non_empty("nom_reg")}
    )


def counts_with_region_names(patients: DataFrame, incidence: DataFrame) -> DataFrame:
    """Join region names to the latest counts, with one row per spelling. Unmatched regions get a null name."""
    region_names = incidence.filter(F.col("nom_reg") != "")
    joined = lookup_dimension(
        latest_counts(patients), region_names, "reg", "num_reg", ["nom_reg"]
    )
    return joined.select("reg", "jour", "nom_reg", *COUNT_COLUMNS)


def regional_series(
    patients: DataFrame, incidence: DataFrame, regions: Collection[str] | None = None
) -> DataFrame:
    """Return ICU patient counts per region name for every reported day, with bands for a stacked chart."""
    filtered = filter_facets(
        counts_with_region_names(patients, incidence), {"nom_reg": regions}
    )
    series = series_by_group(
        filtered, "nom_reg", "jour", "rea", points=filter_all_ages(patients)
    )
    return stack_series(
        series.select("nom_reg", F.inline("series")), "nom_reg", "jour", "rea"
    )


def regional_arrays(patients: DataFrame) -> DataFrame:
    """Return one array of ICU patient counts per region code, aligned to the same reported days."""
    series = series_by_group(
        latest_counts(patients), "reg", "jour", "rea", points=filter_all_ages(patients)
    )
    days = F.col("series.jour")
    return project(
        series,
        "reg",
        first_day=F.array_min(days),
        last_day=F.array_max(days),
        rea_series="series.rea",
    )
