"""Hospital activity metrics from claims data: stays, acts (performed procedures) and outpatient billing.

A stay is keyed by facility (``eta_num``) and stay number (``rsa_num``). It may have several summary
rows and is valid if any of them is valid. Codes are compared as received, without normalization.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.dates import packed_date
from wardmill.functions.numbers import label_by_last_digit, zero_if_null, ratio
from wardmill.functions.text import composite_key, non_empty
from wardmill.operators.grouping import count_by, count_distinct_by, sum_by
from wardmill.operators.joins import lookup_dimension, merge_left, semi_join
from wardmill.operators.rows import (
    union_tables,
    filter_equal,
    filter_facets,
    keep_first_keys,
    not_starts_with,
    not_in,
    project,
)
from wardmill.operators.series import series_by_group, stack_series
from wardmill.plans import epidemic
from wardmill.sources.workspace import materialize

STAY_KEY = ("eta_num", "rsa_num")

# Facilities whose activity is also reported by their parent group.
DOUBLE_COUNTED_FACILITIES = tuple(
    str(number) for number in range(990_000_001, 990_000_047)
)

# Claims codes: the case-group prefix for error stays, the entry mode and origin for emergency
# admissions, the billing code for emergency visits, and the default procedure to report.
ERROR_GROUP_PREFIX = "90"
EMERGENCY_MODE, EMERGENCY_ORIGIN = 8, 5
EMERGENCY_VISIT_CODE = "ATU"
DEFAULT_PROCEDURE = "AAFA003"

# Billing rows with any other sector are treated as state-run.
PRIVATE_SECTOR = "private"

# Region names, indexed by the last digit (0-9) of the facility ID.
REGIONS = (
    "CORSICA",
    "BRETAGNE",
    "ILE_DE_FRANCE",
    "HAUTS_DE_FRANCE",
    "ALSACE_FRANCHE_COMTE",
    "NORMANDIE",
    "AQUITAINE",
    "OCCITANIE",
    "BOURGOGNE",
    "OUTRE-MER",
)

N_REPORTED_CODES = 100

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def is_emergency() -> Column:
    return (F.col("ent_mod") == EMERGENCY_MODE) & (F.col("ent_prv") == EMERGENCY_ORIGIN)


def is_private() -> Column:
    return F.col("sector") == PRIVATE_SECTOR


def is_valid(double_counted: Collection[str]) -> Column:
    """Check that a stay summary is neither in an error group nor from a double-counted facility."""
    return not_starts_with("grg_ghm", ERROR_GROUP_PREFIX) & not_in(
        "eta_num", double_counted
    )


def filter_valid_stays(
    stays: DataFrame, double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES
) -> DataFrame:
    return stays.filter(is_valid(double_counted))


def stays_per_facility(
    stays: DataFrame, double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES
) -> DataFrame:
    """Count distinct valid stays per facility as ``nb_sej``."""
    return count_distinct_by(
        filter_valid_stays(stays, double_counted), ["eta_num"], ["rsa_num"], "nb_sej"
    )


def emergency_admissions(
    stays: DataFrame, double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES
) -> DataFrame:
    """Count distinct valid stays admitted from the emergency unit per facility as ``nb_urg_hosp``."""
    emergency_stays = filter_valid_stays(stays, double_counted).filter(is_emergency())
    return count_distinct_by(emergency_stays, ["eta_num"], ["rsa_num"], "nb_urg_hosp")


def union_billing(
    state_run_billing: DataFrame, private_billing: DataFrame
) -> DataFrame:
    """Union state-run and private billing, adding the corresponding ``sector`` to any input without that column."""

    def with_default_sector(df: DataFrame, sector: str) -> DataFrame:
        return df if "sector" in df.columns else df.withColumn("sector", F.lit(sector))

    return union_tables(
        with_default_sector(state_run_billing, "state-run"),
        with_default_sector(private_billing, PRIVATE_SECTOR),
    )


def _filter_emergency_billing(
    billing: DataFrame, double_counted: Collection[str]
) -> DataFrame:
    """Filter billing to emergency visits. The ``double_counted`` exclusion applies only to the state-run sector."""
    is_counted_once = is_private() | not_in("eta_num", double_counted)
    return filter_equal(billing, act_cod=EMERGENCY_VISIT_CODE).filter(is_counted_once)


def emergency_visits(
    stays: DataFrame,
    state_run_billing: DataFrame,
    private_billing: DataFrame,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Count outpatient emergency visits (``nb_urg_ext``) per facility and sector, and join admission counts.

    Facilities with admissions but no billed visit appear under sector ``none``.
    """
    billing = union_billing(state_run_billing, private_billing)
    outpatient_visits = sum_by(
        _filter_emergency_billing(billing, double_counted),
        ["eta_num", "sector"],
        nb_urg_ext="act_nbr",
    )
    joined = outpatient_visits.join(
        emergency_admissions(stays, double_counted), "eta_num", "full"
    )
    return joined.fillna({"sector": "none", "nb_urg_ext": 0, "nb_urg_hosp": 0})


def stay_activity(
    acts: DataFrame,
    stays: DataFrame,
    code: str,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Return one row per valid stay with ``from_emergency`` and ``nb_act`` for ``code`` (null if not performed).

    Acts and stays are unioned and aggregated instead of joined. This needs a single shuffle, avoids
    join fan-out on duplicate keys, and also works when both inputs are streams.
    """
    summaries = project(
        filter_valid_stays(stays, double_counted),
        *STAY_KEY,
        from_emergency=is_emergency().eqNullSafe(True),
    )
    matching_acts = project(
        filter_equal(acts, cdc_act=code), *STAY_KEY, nb_act=zero_if_null("nbr_exe_act")
    )
    return (
        union_tables(summaries, matching_acts)
        .groupBy(*STAY_KEY)
        .agg(
            F.bool_or("from_emergency").alias("from_emergency"),
            F.sum("nb_act").alias("nb_act"),
        )
        .filter(F.col("from_emergency").isNotNull())
    )


def procedure_volume(
    acts: DataFrame,
    stays: DataFrame,
    code: str = DEFAULT_PROCEDURE,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Return ``nb_act``, the number of times each facility performed procedure ``code`` during valid stays."""
    stays_with_procedure = stay_activity(acts, stays, code, double_counted).filter(
        F.col("nb_act").isNotNull()
    )
    return sum_by(stays_with_procedure, ["eta_num"], nb_act="nb_act")


def facility_activity(
    acts: DataFrame,
    stays: DataFrame,
    billing: DataFrame,
    code: str = DEFAULT_PROCEDURE,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Aggregate stays, emergency admissions, outpatient emergency visits and one procedure's volume per facility."""
    per_stay = stay_activity(acts, stays, code, double_counted).withColumn(
        "one_stay", F.lit(1)
    )
    visits = _filter_emergency_billing(billing, double_counted).select(
        "eta_num", "act_nbr"
    )
    return sum_by(
        union_tables(per_stay, visits),
        ["eta_num"],
        nb_sej="one_stay",
        nb_urg_hosp=F.col("from_emergency").cast("int"),
        nb_urg_ext="act_nbr",
        nb_act="nb_act",
    )


def filter_acts_by_valid_stays(
    acts: DataFrame,
    stays: DataFrame,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    return semi_join(acts, filter_valid_stays(stays, double_counted), STAY_KEY)


def stays_per_procedure(
    acts: DataFrame,
    stays: DataFrame,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
    key: Sequence[str] = STAY_KEY,
) -> DataFrame:
    """Count valid stays per procedure as ``nb_sej``, deduplicating stays by ``key``."""
    valid_acts = filter_acts_by_valid_stays(
        acts.select(*STAY_KEY, "cdc_act"), stays, double_counted
    )
    return count_by(
        valid_acts.select(*key, "cdc_act").distinct(), ["cdc_act"], nb_sej="*"
    )


def approx_stays_per_procedure(
    acts: DataFrame,
    stays: DataFrame,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Count acts and estimate distinct stays and facilities (HyperLogLog) per procedure in one aggregation."""

    def estimate_distinct_count(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS))

    coded_acts = acts.select(*STAY_KEY, "cdc_act").filter(F.col("cdc_act").isNotNull())
    return (
        filter_acts_by_valid_stays(coded_acts, stays, double_counted)
        .groupBy("cdc_act")
        .agg(
            F.count("*").alias("n_acts"),
            estimate_distinct_count(F.xxhash64(*STAY_KEY)).alias("nb_sej"),
            estimate_distinct_count(F.xxhash64("eta_num")).alias("n_facilities"),
        )
    )


def act_audit(
    acts: DataFrame,
    stays: DataFrame,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Count acts and stays per facility and status: ``valid``, or the validation rule that rejects them."""
    summaries = project(
        stays, *STAY_KEY, is_sound=not_starts_with("grg_ghm", ERROR_GROUP_PREFIX)
    )
    per_stay = (
        union_tables(summaries, project(acts, *STAY_KEY, act=F.lit(1)))
        .groupBy(*STAY_KEY)
        .agg(F.bool_or("is_sound").alias("is_sound"), F.count("act").alias("n_acts"))
        .filter(F.col("n_acts") > 0)
    )
    status = (
        F.when(F.col("eta_num").isin(list(double_counted)), "double_counted")
        .when(F.col("is_sound").isNull(), "no_stay")
        .when(F.col("is_sound"), "valid")
        .otherwise("error_stay")
    )
    return sum_by(
        per_stay.withColumn("status", status),
        ["eta_num", "status"],
        n_acts="n_acts",
        n_stays=F.lit(1),
    )


def _with_region(df: DataFrame, facilities: DataFrame | None) -> DataFrame:
    if facilities is None:
        return df.withColumn("reg_name", label_by_last_digit("eta_num", REGIONS))
    return lookup_dimension(df, facilities, "eta_num", "eta_num", ["reg_name"])


def act_extract(
    acts: DataFrame,
    stays: DataFrame,
    n_codes: int = N_REPORTED_CODES,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
    facilities: DataFrame | None = None,
) -> DataFrame:
    """Build the detail table for the regional report, with one row per act and matching stay summary.

    Includes all acts, valid or not, for the first ``n_codes`` codes that occur in a valid stay. Regions come
    from the ``facilities`` lookup table (``eta_num``, ``reg_name``) if given, otherwise from the ID's last digit.
    """
    summaries = project(stays, *STAY_KEY, "ent_dat", qualifies=is_valid(double_counted))

    def join_summaries(candidate_acts: DataFrame) -> DataFrame:
        return merge_left(
            candidate_acts.select(*STAY_KEY, "cdc_act"), summaries, STAY_KEY
        )

    reported_acts = keep_first_keys(acts, "cdc_act", n_codes, join_summaries)
    return project(
        _with_region(reported_acts, facilities).withColumn(
            "entry", packed_date("ent_dat")
        ),
        "cdc_act",
        stay_key=composite_key(STAY_KEY, "_"),
        eta_num="eta_num",
        reg_name="reg_name",
        ent_dat="ent_dat",
        ent_month=F.month("entry"),
        ent_day=F.dayofmonth("entry"),
    )


def procedures_by_region_month(
    acts: DataFrame,
    stays: DataFrame,
    regions: Collection[str] | None = None,
    n_codes: int = N_REPORTED_CODES,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
    facilities: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_acts`` for the first ``n_codes`` procedure codes per region and admission month, across all years.

    Equivalent to ``extract_by_region_month(act_extract(...))``, but avoids the fan-out between acts and
    summary rows: both sides are pre-aggregated per stay before the join, and the counts are multiplied.
    """
    per_stay_and_month = stays.groupBy(
        *STAY_KEY, F.month(packed_date("ent_dat")).alias("ent_month")
    ).agg(
        F.bool_or(is_valid(double_counted)).alias("is_valid"),
        F.count("*").alias("n_summaries"),
    )

    def count_act_summary_pairs(candidate_acts: DataFrame) -> DataFrame:
        joined = count_by(candidate_acts, [*STAY_KEY, "cdc_act"], n="*").join(
            per_stay_and_month, list(STAY_KEY)
        )
        grouped = _with_region(joined, facilities).groupBy(
            "cdc_act", "reg_name", "ent_month"
        )
        return grouped.agg(
            F.bool_or("is_valid").alias("qualifies"),
            F.sum(F.col("n") * F.col("n_summaries")).alias("n"),
        )

    reported_counts = filter_facets(
        keep_first_keys(acts, "cdc_act", n_codes, count_act_summary_pairs),
        {"reg_name": regions},
    )
    return sum_by(reported_counts, ["reg_name", "ent_month"], n_acts="n")


def extract_coverage(
    acts: DataFrame,
    stays: DataFrame,
    billing: DataFrame,
    n_codes: int = N_REPORTED_CODES,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Count the known values of the ``code`` and ``facility`` dimensions and how many ``act_extract`` covers.

    Known codes come from valid stays; known facilities come from any input row. The extract includes every act
    for its codes, so coverage can be computed without building it.
    """
    valid_acts = filter_acts_by_valid_stays(
        acts.select(*STAY_KEY, "cdc_act").dropna(), stays, double_counted
    )
    codes = materialize(valid_acts.select("cdc_act").distinct())
    is_covered = F.col("cdc_act").isin(
        [row.cdc_act for row in codes.orderBy("cdc_act").limit(n_codes).collect()]
    )
    other_facility_ids = (df.select("eta_num") for df in (stays, billing))
    facility_rows = union_tables(
        project(acts, "eta_num", reached=is_covered), *other_facility_ids
    )
    dimensions = {
        "code": codes.withColumn("reached", is_covered),
        "facility": facility_rows.groupBy("eta_num").agg(
            F.bool_or("reached").alias("reached")
        ),
    }
    agg_exprs = F.count("*").alias("n_known"), F.count_if("reached").alias("n_reached")
    counts = (
        df.agg(F.lit(name).alias("dimension"), *agg_exprs)
        for name, df in dimensions.items()
    )
    return union_tables(*counts).withColumn("share", ratio("n_reached", "n_known"))


def extract_by_region_month(
    extract: DataFrame, regions: Collection[str] | None = None
) -> DataFrame:
    """Build the regional report from saved ``act_extract`` output."""
    return count_by(
        filter_facets(extract, {"reg_name": regions}),
        ["reg_name", "ent_month"],
        n_acts="*",
    )


def _months(report: DataFrame) -> DataFrame:
    return report.sparkSession.range(1, 13, numPartitions=1).select(
        F.col("id").cast("int").alias("ent_month")
    )


def month_by_region_wide(report: DataFrame) -> DataFrame:
    """Pivot the regional report to twelve monthly rows with one column per region."""
    region_columns = {
        region.lower().replace("-", "_"): F.when(
            F.col("reg_name") == region, F.col("n_acts")
        )
        for region in REGIONS
    }
    return sum_by(
        union_tables(report, _months(report)), ["ent_month"], **region_columns
    )


def month_by_region_stacked(report: DataFrame) -> DataFrame:
    """Expand the regional report to all twelve months and add each region's band for a stacked chart."""
    series = series_by_group(
        report, "reg_name", "ent_month", "n_acts", points=_months(report)
    )
    return stack_series(
        series.select("reg_name", F.inline("series")), "reg_name", "ent_month", "n_acts"
    )


def compare_procedures_with_icu_occupancy(
    acts: DataFrame,
    stays: DataFrame,
    patients: DataFrame,
    double_counted: Collection[str] = DOUBLE_COUNTED_FACILITIES,
) -> DataFrame:
    """Return the act count for valid stays and the mean daily ICU occupancy per calendar month."""
    admissions = project(
        filter_valid_stays(stays, double_counted),
        *STAY_KEY,
        entry=packed_date("ent_dat"),
    )
    per_stay = (
        union_tables(admissions, project(acts, *STAY_KEY, act=F.lit(1)))
        .groupBy(*STAY_KEY)
        .agg(F.min("entry").alias("day"), F.count("act").alias("n_acts"))
        .filter(F.col("day").isNotNull() & (F.col("n_acts") > 0))
    )
    daily_occupancy = project(epidemic.daily_totals(patients), "rea", day="jour")
    return (
        union_tables(per_stay.select("day", "n_acts"), daily_occupancy)
        .groupBy(F.trunc("day", "month").alias("month_start"))
        .agg(
            zero_if_null(F.sum("n_acts")).alias("n_acts"),
            F.avg("rea").alias("mean_rea"),
        )
    )


def summarize_claims_file(df: DataFrame, code_column: str | None) -> DataFrame:
    """Count rows (``n_rows``) and distinct non-empty codes (``n_codes``) per facility in a claims file."""
    code_count = F.count_distinct(non_empty(code_column or F.lit("")))
    return df.groupBy("eta_num").agg(
        F.count("*").alias("n_rows"), code_count.alias("n_codes")
    )
