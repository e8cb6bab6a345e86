"""Consolidate and clean milling machine sensor feeds, then build model features.

Each machine sends channels A and B several times a second, D every second and C less often, and logs
each start of a programme and mode. IDs are assigned at ingestion, so a higher ID means a newer row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.numbers import finite
from wardmill.functions.text import composite_key, non_empty
from wardmill.functions.vectors import one_hot
from wardmill.models.naive_bayes import RobustNaiveBayes
from wardmill.operators.features import (
    assemble_vector,
    build_category_index,
    hold_out_groups,
    standardize,
)
from wardmill.operators.grouping import count_by
from wardmill.operators.joins import lookup_join
from wardmill.operators.ordered import forward_fill, head_tail
from wardmill.operators.rows import union_tables, filter_equal, project
from wardmill.operators.time_joins import (
    HistoryTable,
    asof_join,
    asof_self_join,
    join_on_time,
)
from wardmill.sources.workspace import materialize

VALUE_COLUMNS = ("value_a", "value_b", "value_c", "value_d")
MODE_COLUMNS = ("debut_prog_mode", "programme", "mill_mode")
AB_COLUMNS = ("reading_id", "machine_id", "date_ab", "value_a", "value_b")
CONSOLIDATED_COLUMNS = (
    *AB_COLUMNS,
    "date_d",
    "value_d",
    *MODE_COLUMNS,
    "date_c",
    "value_c",
)
_ONE_HOT_PREFIX = "prog_mode_vec_"


class Feeds(NamedTuple):
    """The four input sources. Sensor feed X has ``reading_id``, ``machine_id``, ``date_x`` and its value columns."""

    ab: DataFrame
    c: DataFrame
    d: DataFrame
    modes: DataFrame


def split_feeds(readings: DataFrame, modes: DataFrame) -> Feeds:
    """Split the landing table into one DataFrame per feed."""

    def select_feed(name: str, *value_columns: str) -> DataFrame:
        timestamp = F.col("ts").alias(f"date_{name.lower()}")
        return filter_equal(readings, feed=name).select(
            "reading_id", "machine_id", timestamp, *value_columns
        )

    return Feeds(
        select_feed("AB", "value_a", "value_b"),
        select_feed("C", "value_c"),
        select_feed("D", "value_d"),
        modes,
    )


def with_nulls_for_missing(rows: DataFrame) -> DataFrame:
    """Replace NaN, infinite values and empty programme or mode names with nulls."""
    cleaners = {
        **dict.fromkeys(VALUE_COLUMNS, finite),
        "programme": non_empty,
        "mill_mode": non_empty,
    }
    return rows.withColumns(
        {name: cleaners[name](name) for name in rows.columns if name in cleaners}
    )


def consolidate(feeds: Feeds) -> DataFrame:
    """As-of join each timestamped A/B reading to its machine's latest D, mode and C, with no lookback limit."""
    ab, c, d, modes = map(with_nulls_for_missing, feeds)
    histories = [
        HistoryTable(d, "date_d", "reading_id"),
        HistoryTable(modes, "debut_prog_mode", "change_id"),
        HistoryTable(c, "date_c", "reading_id"),
    ]
    timestamped = ab.filter(F.isnotnull("date_ab"))
    return asof_join(
        timestamped, "date_ab", "reading_id", histories, ["machine_id"]
    ).select(*CONSOLIDATED_COLUMNS)


def consolidate_landing_table(
    readings: DataFrame, modes: DataFrame, keep_untimed: bool = False
) -> DataFrame:
    """Like ``consolidate``, but read the landing table directly to avoid a separate scan per feed."""

    def build_reading_struct(feed: str) -> Column:
        channel = feed.lower()
        return F.when(
            F.col("feed") == feed,
            F.struct(F.col("ts").alias(f"date_{channel}"), f"value_{channel}"),
        )

    normalized = with_nulls_for_missing(
        readings if keep_untimed else readings.filter(F.isnotnull("ts"))
    )
    measurements = project(
        normalized.withColumn("date_ab", F.col("ts")),
        *AB_COLUMNS,
        is_ab=F.col("feed") == "AB",
        d=build_reading_struct("D"),
        c=build_reading_struct("C"),
    )
    mode_changes = project(
        with_nulls_for_missing(modes),
        "machine_id",
        reading_id="change_id",
        date_ab="debut_prog_mode",
        is_ab=F.lit(False),
        mode=F.struct(*MODE_COLUMNS),
    )
    timeline = union_tables(measurements, mode_changes)
    return asof_self_join(
        timeline, "date_ab", "reading_id", "is_ab", ["d", "mode", "c"], ["machine_id"]
    )


def _merge_slow_feeds(c: DataFrame, d: DataFrame, modes: DataFrame) -> DataFrame:
    """Merge C, D and modes into one row per machine and timestamp (``moment``), keeping each source's latest row."""
    columns_by_id = {
        "d_id": ("date_d", "value_d"),
        "change_id": MODE_COLUMNS,
        "c_id": ("date_c", "value_c"),
    }
    return (
        union_tables(
            d.withColumnRenamed("reading_id", "d_id").withColumn(
                "moment", F.col("date_d")
            ),
            c.withColumnRenamed("reading_id", "c_id").withColumn(
                "moment", F.col("date_c")
            ),
            modes.withColumn("moment", F.col("debut_prog_mode")),
        )
        .filter(F.isnotnull("moment"))
        .groupBy("machine_id", "moment")
        .agg(
            *(
                F.max_by(name, id_column).alias(name)
                for id_column, names in columns_by_id.items()
                for name in names
            )
        )
    )


def _forward_fill_slow_feeds(merged: DataFrame) -> DataFrame:
    """Forward-fill D and the mode. At timestamps with no D reading, emit mode changes and C as separate rows."""
    separate_parts = F.array(
        F.when(F.isnotnull("debut_prog_mode"), "mode"),
        F.when(F.isnotnull("date_c"), "c"),
    )
    parts = F.when(F.isnotnull("date_d"), F.lit(["all"])).otherwise(separate_parts)
    with_parts = materialize(merged.withColumn("parts", parts))
    filled = forward_fill(
        with_parts, ["date_d", "value_d", *MODE_COLUMNS], ["moment"], ["machine_id"]
    )
    part = F.col("part")
    return (
        filled.withColumn("part", F.explode("parts"))
        .filter(part.isNotNull())
        .withColumns({name: F.when(part != "c", F.col(name)) for name in MODE_COLUMNS})
        .withColumns(
            {
                name: F.when(part != "mode", F.col(name))
                for name in ("date_c", "value_c")
            }
        )
        .drop("moment", "parts", "part")
    )


def consolidate_exact(feeds: Feeds) -> DataFrame:
    """Outer-join the feeds on matching timestamps, keeping the unmatched rows of every source.

    A mode change or C reading is merged only with a D reading that has the same timestamp. Modes are
    forward-filled over the D and mode rows, and D over all rows. A/B readings join to D at one-second granularity.
    """
    ab, c, d, modes = map(with_nulls_for_missing, feeds)
    slow_feeds = materialize(_forward_fill_slow_feeds(_merge_slow_feeds(c, d, modes)))
    joined = join_on_time(
        ab.filter(F.isnotnull("date_ab")),
        slow_feeds,
        "date_ab",
        "date_d",
        ["machine_id"],
        "second",
    )
    return joined.select(*CONSOLIDATED_COLUMNS)


def clean(consolidated: DataFrame) -> DataFrame:
    """Drop consolidated rows with any missing value."""
    return with_nulls_for_missing(consolidated).dropna(how="any")


def build_features(clean_rows: DataFrame) -> DataFrame:
    """Standardize the channels as ``z_a`` to ``z_d`` and one-hot encode the programme/mode combination.

    One-hot columns are ordered by descending frequency. The least frequent combination is encoded as all zeros.
    """
    with_category = clean_rows.withColumn(
        "prog_mode", composite_key(["programme", "mill_mode"])
    )
    category_index, n_categories = build_category_index(with_category, "prog_mode")
    scaled_columns = {name.replace("value", "z"): name for name in VALUE_COLUMNS}
    indexed = lookup_join(
        standardize(with_category, scaled_columns), category_index, ["prog_mode"]
    )
    one_hot_columns = one_hot("category_no", n_categories - 1, _ONE_HOT_PREFIX)
    return indexed.select(
        "reading_id",
        "machine_id",
        "date_ab",
        *scaled_columns,
        *one_hot_columns,
        "prog_mode",
    )


def assemble_one_hot_vector(feature_rows: DataFrame) -> DataFrame:
    """Assemble the one-hot columns from ``build_features`` into the array ``prog_mode_vec``."""
    one_hot_columns = [
        name for name in feature_rows.columns if name.startswith(_ONE_HOT_PREFIX)
    ]
    vector = F.array(*(F.col(name).cast("double") for name in one_hot_columns)).cast(
        "array<double>"
    )
    passthrough_columns = feature_rows.drop(*one_hot_columns, "prog_mode").columns
    return project(
        feature_rows, *passthrough_columns, prog_mode_vec=vector, prog_mode="prog_mode"
    )


def build_feature_vectors(clean_rows: DataFrame) -> DataFrame:
    """Return ``build_features`` output as arrays: ``channels`` (standardized A to D, in order) and ``prog_mode_vec``."""
    assembled = assemble_vector(
        assemble_one_hot_vector(build_features(clean_rows)),
        [name.replace("value", "z") for name in VALUE_COLUMNS],
        "channels",
    )
    return assembled.select(
        "reading_id", "machine_id", "date_ab", "channels", "prog_mode_vec", "prog_mode"
    )


def audit_dropped_readings(readings: DataFrame, modes: DataFrame) -> DataFrame:
    """Count A/B readings per machine and status: ``clean`` or the first validation check that failed."""
    status = (
        F.when(F.isnull("date_ab"), "no_time")
        .when(F.isnull("value_a") | F.isnull("value_b"), "no_ab")
        .when(F.isnull("value_c"), "no_c")
        .when(F.isnull("value_d"), "no_d")
        .when(F.isnull("programme") | F.isnull("mill_mode"), "no_mode")
        .otherwise("clean")
    )
    consolidated = consolidate_landing_table(readings, modes, keep_untimed=True)
    return count_by(
        consolidated.withColumn("status", status), ["machine_id", "status"], n_rows="*"
    )


def stage_summary(rows: DataFrame) -> DataFrame:
    """Return a pipeline stage's row count and time range per machine."""
    return rows.groupBy("machine_id").agg(
        F.count("*").alias("n_rows"),
        F.min("date_ab").alias("first_time"),
        F.max("date_ab").alias("last_time"),
    )


def preview(feeds: Feeds, n: int = 5) -> DataFrame:
    """Return the earliest and latest ``n`` timestamped rows of each source."""
    sources = {
        "AB": project(
            feeds.ab, row_id="reading_id", machine_id="machine_id", ts="date_ab"
        ),
        "C": project(
            feeds.c, row_id="reading_id", machine_id="machine_id", ts="date_c"
        ),
        "D": project(
            feeds.d, row_id="reading_id", machine_id="machine_id", ts="date_d"
        ),
        "modes": project(
            feeds.modes,
            row_id="change_id",
            machine_id="machine_id",
            ts="debut_prog_mode",
        ),
    }
    previews = (
        head_tail(df.filter(F.col("ts").isNotNull()), ["ts", "row_id"], n).select(
            F.lit(name).alias("source"), "*"
        )
        for name, df in sources.items()
    )
    return union_tables(*previews)


def predict_modes(clean_rows: DataFrame) -> DataFrame:
    """Train a naive Bayes classifier on the four channels and predict the mode for every row.

    A fifth of the machines form the validation set (``subset`` is ``valid``). Consecutive readings are highly
    correlated, so a row-level split would not measure how well the model generalizes to a new machine.
    """
    examples = materialize(
        clean_rows.select("reading_id", "machine_id", "mill_mode", *VALUE_COLUMNS)
    )
    with_subset = hold_out_groups(examples, "machine_id")
    model = RobustNaiveBayes.fit(
        filter_equal(with_subset, subset="train"), VALUE_COLUMNS, "mill_mode"
    )
    return model.with_prediction(with_subset).select(
        "reading_id", "machine_id", "mill_mode", "subset", "prediction"
    )
