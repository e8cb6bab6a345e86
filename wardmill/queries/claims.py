"""Hospital activity reports. Tables: hospital_stays, hospital_acts, outpatient_billing."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs import claims as jobs
from wardmill.operators.grouping import profile
from wardmill.plans import claims
from wardmill.sources.csv import write_csv_concurrently
from wardmill.sources.tables import read_table, stream_table
from wardmill.sources.workspace import new_work_path, work_scope
from wardmill.streaming import claims as streams


def _read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hospital_stays")


def _read_acts_and_stays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "hospital_acts"), _read_stays(spark, data_dir)


def _read_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outpatient_billing")


def claims_copy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and copy the claims CSV files, then count rows and distinct codes per copied table and facility."""
    acts, stays = _read_acts_and_stays(spark, data_dir)
    billing = _read_billing(spark, data_dir)
    tables = {
        "A": acts,
        "B": stays,
        "FB": billing.filter(claims.is_private()),
        "FBSTC": billing.filter(~claims.is_private()),
    }
    target_template = new_work_path(spark, "claims") + "/{name}"
    with work_scope(spark):
        source_template = new_work_path(spark, "delivery") + "/claims_{name}.csv"
        write_csv_concurrently(
            {source_template.format(name=name): df for name, df in tables.items()}
        )
        return jobs.copy_claims(spark, source_template, target_template, list(tables))


def stays_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stay summaries: data type, non-null count and cardinality."""
    return profile(_read_stays(spark, data_dir))


def stays_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid stays per facility."""
    return claims.stays_per_facility(_read_stays(spark, data_dir))


def emergency_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid stays that began in the emergency unit, per facility."""
    return claims.emergency_admissions(_read_stays(spark, data_dir))


def emergency_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emergency visits with and without admission, per facility and sector."""
    billing = _read_billing(spark, data_dir)
    is_private = claims.is_private()
    return claims.emergency_visits(
        _read_stays(spark, data_dir),
        billing.filter(~is_private),
        billing.filter(is_private),
    )


def procedure_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each facility performed the default procedure during valid stays."""
    return claims.procedure_volume(*_read_acts_and_stays(spark, data_dir))


def facility_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with stay counts, emergency counts and the default procedure's volume."""
    return claims.facility_activity(
        *_read_acts_and_stays(spark, data_dir), _read_billing(spark, data_dir)
    )


def stays_per_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid stays per procedure code."""
    return claims.stays_per_procedure(*_read_acts_and_stays(spark, data_dir))


def approx_stays_per_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acts per procedure code, with approximate distinct counts of stays and facilities."""
    return claims.approx_stays_per_procedure(*_read_acts_and_stays(spark, data_dir))


def claims_act_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the acts dropped by each cleaning rule, per facility."""
    return claims.act_audit(*_read_acts_and_stays(spark, data_dir))


def procedure_act_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract acts for the first 100 procedure codes with region and admission day, reading and writing CSV."""
    target_path = new_work_path(spark, "extract")
    with work_scope(spark):
        source_paths = new_work_path(spark, "acts"), new_work_path(spark, "stays")
        write_csv_concurrently(
            dict(zip(source_paths, _read_acts_and_stays(spark, data_dir)))
        )
        return jobs.save_act_extract(spark, *source_paths, target_path)


def act_extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the procedure codes and facilities in the claims, and how many of them the act extract covers."""
    return claims.extract_coverage(
        *_read_acts_and_stays(spark, data_dir), _read_billing(spark, data_dir)
    )


def procedures_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: act counts for the first 100 procedure codes by region and admission month."""
    return claims.procedures_by_region_month(*_read_acts_and_stays(spark, data_dir))


def procedures_month_by_region_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main report to twelve monthly rows with one column per region."""
    return claims.month_by_region_wide(procedures_by_region_month(spark, data_dir))


def procedures_month_by_region_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the main report to all twelve months and add lower and upper bounds for a stacked area chart."""
    return claims.month_by_region_stacked(procedures_by_region_month(spark, data_dir))


def procedures_against_intensive_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly procedure counts with ICU occupancy. Also reads epidemic_patients."""
    patients = read_table(spark, data_dir, "epidemic_patients")
    return claims.compare_procedures_with_icu_occupancy(
        *_read_acts_and_stays(spark, data_dir), patients
    )


def stream_stays_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return counts of valid stays and emergency admissions per facility."""
    stays = stream_table(spark, data_dir, "hospital_stays")
    return streams.stays_per_facility(stays, new_work_path(spark, "stream")).result()


def stream_procedure_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the default procedure's volume per facility."""
    acts, stays = (
        stream_table(spark, data_dir, name)
        for name in ("hospital_acts", "hospital_stays")
    )
    return streams.procedure_volume(
        acts, stays, new_work_path(spark, "stream")
    ).result()
