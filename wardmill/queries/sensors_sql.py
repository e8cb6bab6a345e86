"""Reference DuckDB SQL for ``queries.sensors``. Tests compare each query's result with its SQL equivalent."""

from wardmill.queries.vibration_sql import fences_cte


def _latest_per_timestamp_cte(feed: str) -> str:
    alias = feed.lower()
    return f"""{alias} AS (
    SELECT machine_id, ts AS date_{alias}, CASE WHEN isfinite(value_{alias}) THEN value_{alias} END AS value_{alias}
    FROM vibration_readings WHERE feed = '{feed}' AND ts IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY machine_id, ts)
)"""


_FEEDS = f"""
WITH ab AS (
    SELECT reading_id, machine_id, ts AS date_ab,
           CASE WHEN isfinite(value_a) THEN value_a END AS value_a,
           CASE WHEN isfinite(value_b) THEN value_b END AS value_b
    FROM vibration_readings WHERE feed = 'AB' AND ts IS NOT NULL
), {_latest_per_timestamp_cte("C")}, {_latest_per_timestamp_cte("D")}, m AS (
    SELECT machine_id, debut_prog_mode, nullif(programme, '') AS programme, nullif(mill_mode, '') AS mill_mode
    FROM milling_modes WHERE debut_prog_mode IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY machine_id, debut_prog_mode)
), consolidated AS (
    SELECT ab.*, date_d, value_d, debut_prog_mode, programme, mill_mode, date_c, value_c
    FROM ab
    ASOF LEFT JOIN d ON ab.machine_id = d.machine_id AND date_ab >= date_d
    ASOF LEFT JOIN m ON ab.machine_id = m.machine_id AND date_ab >= debut_prog_mode
    ASOF LEFT JOIN c ON ab.machine_id = c.machine_id AND date_ab >= date_c
), clean AS (
    SELECT * FROM consolidated WHERE COLUMNS(*) IS NOT NULL
)"""

SENSOR_CONSOLIDATE = f"{_FEEDS} SELECT * FROM consolidated"

SENSOR_CLEAN = f"{_FEEDS} SELECT * FROM clean"

STREAM_SENSOR_CONSOLIDATE = f"""{_FEEDS}
SELECT reading_id, machine_id, date_ab, value_a, value_b, value_c, value_d, programme, mill_mode
FROM consolidated"""

SENSOR_CONSOLIDATE_EXACT = f"""{_FEEDS}, d_with_m AS (
    SELECT coalesce(d.machine_id, m.machine_id) AS machine_id, coalesce(date_d, debut_prog_mode) AS moment,
           date_d, value_d, debut_prog_mode, programme, mill_mode
    FROM d FULL JOIN m ON d.machine_id = m.machine_id AND date_d = debut_prog_mode
), modes_filled AS (
    SELECT machine_id, moment, date_d, value_d,
           last_value(debut_prog_mode IGNORE NULLS) OVER w AS debut_prog_mode,
           last_value(programme IGNORE NULLS) OVER w AS programme,
           last_value(mill_mode IGNORE NULLS) OVER w AS mill_mode
    FROM d_with_m WINDOW w AS (PARTITION BY machine_id ORDER BY moment)
), with_c AS (
    SELECT coalesce(f.machine_id, c.machine_id) AS machine_id, coalesce(moment, date_c) AS moment,
           date_d, value_d, debut_prog_mode, programme, mill_mode, date_c, value_c
    FROM modes_filled f FULL JOIN c ON f.machine_id = c.machine_id AND date_d = date_c
), slow AS (
    SELECT * REPLACE (last_value(date_d IGNORE NULLS) OVER w AS date_d,
                      last_value(value_d IGNORE NULLS) OVER w AS value_d)
    FROM with_c WINDOW w AS (PARTITION BY machine_id ORDER BY moment)
)
SELECT reading_id, coalesce(ab.machine_id, slow.machine_id) AS machine_id, date_ab, value_a, value_b,
       date_d, value_d, debut_prog_mode, programme, mill_mode, date_c, value_c
FROM ab FULL JOIN slow ON ab.machine_id = slow.machine_id AND date_trunc('second', date_ab) = date_d"""

_Z_SCORES = ", ".join(
    f"coalesce((value_{channel} - avg(value_{channel}) OVER ()) / nullif(stddev_samp(value_{channel}) OVER (), 0), 0) AS z_{channel}"
    for channel in "abcd"
)

SENSOR_FEATURES = f"""{_FEEDS}, labelled AS (
    SELECT *, programme || mill_mode AS prog_mode FROM clean
), numbered AS (
    SELECT prog_mode, row_number() OVER (ORDER BY count(*) DESC, prog_mode) - 1 AS number, count(*) OVER () AS k
    FROM labelled GROUP BY prog_mode
)
SELECT reading_id, machine_id, date_ab, {_Z_SCORES},
       [(slot = number)::DOUBLE FOR slot IN range(k - 1)] AS prog_mode_vec, prog_mode
FROM labelled JOIN numbered USING (prog_mode)"""

SENSOR_FEATURE_VECTORS = f"""
SELECT reading_id, machine_id, date_ab, [z_a, z_b, z_c, z_d] AS channels, prog_mode_vec, prog_mode
FROM ({SENSOR_FEATURES})"""

SENSOR_THREE_STAGE_RUN = f"""{_FEEDS}
SELECT stage, machine_id, count(*) AS n_rows, min(date_ab) AS first_time, max(date_ab) AS last_time
FROM (
    SELECT 'consolidate' AS stage, * FROM consolidated
    UNION ALL SELECT unnest(['clean', 'feature']), * FROM clean
) GROUP BY ALL"""

SENSOR_LOSS_AUDIT = f"""{_FEEDS}
SELECT machine_id, status, count(*) AS n_rows
FROM (
    SELECT machine_id, CASE WHEN value_a IS NULL OR value_b IS NULL THEN 'no_ab'
                            WHEN value_c IS NULL THEN 'no_c'
                            WHEN value_d IS NULL THEN 'no_d'
                            WHEN programme IS NULL OR mill_mode IS NULL THEN 'no_mode'
                            ELSE 'clean' END AS status
    FROM consolidated
    UNION ALL SELECT machine_id, 'no_time' FROM vibration_readings WHERE feed = 'AB' AND ts IS NULL
) GROUP BY ALL"""

SENSOR_OUTLIER_REPORT = f"""{fences_cte("channel")}
SELECT channel, n_values, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (v <= lower_fence OR v >= upper_fence) AS n_outliers
FROM fenced GROUP BY ALL"""

FEED_HEAD_TAIL = """
WITH timed AS (
    SELECT feed AS source, reading_id AS row_id, machine_id, ts
    FROM vibration_readings WHERE feed IN ('AB', 'C', 'D') AND ts IS NOT NULL
    UNION ALL
    SELECT 'modes', change_id, machine_id, debut_prog_mode FROM milling_modes WHERE debut_prog_mode IS NOT NULL
)
SELECT source, side, place::INT AS place, row_id, machine_id, ts
FROM (
    SELECT *, 'head' AS side, row_number() OVER (PARTITION BY source ORDER BY ts, row_id) AS place FROM timed
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY source ORDER BY ts DESC, row_id DESC) FROM timed
) WHERE place <= 5"""
