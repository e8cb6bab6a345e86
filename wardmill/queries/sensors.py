"""Sensor feed alignment, cleaning and modelling queries. Tables: vibration_readings, milling_modes."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs import sensors as jobs
from wardmill.plans import sensors
from wardmill.sources.csv import GZIP_DIALECT, write_csv, write_csv_concurrently
from wardmill.sources.tables import read_table, stream_table
from wardmill.sources.workspace import materialize, new_work_path, work_scope
from wardmill.streaming import sensors as streams


def _read_sensor_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "vibration_readings"), read_table(
        spark, data_dir, "milling_modes"
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> sensors.Feeds:
    return sensors.split_feeds(*_read_sensor_tables(spark, data_dir))


def sensor_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consolidate stage on four CSV feeds, as-of joining each A/B reading to the latest C, D and mode."""
    target_path = new_work_path(spark, "consolidate")
    with work_scope(spark):
        source_paths = jobs.write_feeds(
            _read_feeds(spark, data_dir), new_work_path(spark, "feeds"), compress=True
        )
        return jobs.consolidate(spark, *source_paths, target_path, compress=True)


def sensor_consolidate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the feeds with full outer joins on equal timestamps and write the result as CSV."""
    target_path = new_work_path(spark, "consolidate")
    with work_scope(spark):
        return write_csv(
            sensors.consolidate_exact(_read_feeds(spark, data_dir)),
            target_path,
            GZIP_DIALECT,
        )


def sensor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean stage on the consolidated output, keeping only complete rows."""
    target_path = new_work_path(spark, "clean")
    with work_scope(spark):
        source_path = new_work_path(spark, "consolidate")
        write_csv(
            sensors.consolidate_landing_table(*_read_sensor_tables(spark, data_dir)),
            source_path,
            GZIP_DIALECT,
        )
        return jobs.clean(spark, source_path, target_path, compress=True)


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stage on the cleaned output, standardizing the channels and one-hot encoding the mode."""
    target_path = new_work_path(spark, "feature")
    with work_scope(spark):
        source_path = new_work_path(spark, "clean")
        write_csv(
            sensors.clean(
                sensors.consolidate_landing_table(*_read_sensor_tables(spark, data_dir))
            ),
            source_path,
            GZIP_DIALECT,
        )
        return sensors.assemble_one_hot_vector(
            jobs.features(spark, source_path, target_path, compress=True)
        )


def sensor_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble channels A to D into a feature vector, alongside the one-hot encoded mode."""
    return sensors.build_feature_vectors(
        materialize(
            sensors.clean(
                sensors.consolidate_landing_table(*_read_sensor_tables(spark, data_dir))
            )
        )
    )


def sensor_three_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages under one directory and return the row count and time range per stage and machine."""
    base_path = new_work_path(spark, "sensors")
    jobs.write_feeds(_read_feeds(spark, data_dir), base_path, compress=True)
    return jobs.run_stages(spark, base_path, compress=True)


def sensor_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts per channel from the three CSV feeds."""
    readings_df = read_table(spark, data_dir, "vibration_readings")

    def select_feed(*value_cols: str) -> DataFrame:
        return readings_df.select("reading_id", "machine_id", "ts", *value_cols).dropna(
            "all", subset=value_cols
        )

    ab_path, c_path, d_path, _ = jobs.feed_sources(new_work_path(spark, "feeds"))
    feeds_by_path = {
        ab_path: select_feed("value_a", "value_b"),
        c_path: select_feed("value_c"),
        d_path: select_feed("value_d"),
    }
    write_csv_concurrently(feeds_by_path, GZIP_DIALECT)
    return jobs.outlier_report(spark, ab_path, c_path, d_path)


def sensor_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's A/B readings by status: clean, or the reason they were dropped."""
    return sensors.audit_dropped_readings(*_read_sensor_tables(spark, data_dir))


def feed_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest rows of each source."""
    return sensors.preview(_read_feeds(spark, data_dir))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, byte and row counts per feed from a manifest of the stored feed files."""
    base_path = new_work_path(spark, "feeds")
    feed_paths = (f"{base_path}/{feed}" for feed in ("AB", "C", "D", "modes"))
    write_csv_concurrently(dict(zip(feed_paths, _read_feeds(spark, data_dir))))
    return jobs.feed_manifest(spark, base_path, new_work_path(spark, "manifest"))


def milling_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the milling mode from the four channels, holding out 20% of the machines."""
    return sensors.predict_modes(
        sensors.clean(
            sensors.consolidate_landing_table(*_read_sensor_tables(spark, data_dir))
        )
    )


def stream_sensor_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the final consolidated table."""
    readings_stream = stream_table(spark, data_dir, "vibration_readings")
    modes_stream = stream_table(spark, data_dir, "milling_modes")
    return streams.consolidate(
        readings_stream, modes_stream, new_work_path(spark, "stream")
    ).result()
