"""Reference DuckDB SQL for ``queries.vibration``. Tests compare each query's result with its SQL equivalent."""


def _finite_values_cte(relation: str = "vibration_readings") -> str:
    return f"""
WITH finite AS (
    SELECT * FROM (
        SELECT *, unnest(['a', 'b', 'c', 'd']) AS channel, unnest([value_a, value_b, value_c, value_d]) AS v
        FROM {relation}
    ) WHERE isfinite(v)
)"""


def fences_cte(group_keys: str, relation: str = "vibration_readings") -> str:
    """Build a WITH clause whose ``fenced`` CTE joins each finite value ``v`` to its group's quartiles and IQR fences."""
    return f"""{_finite_values_cte(relation)}, quartiles AS (
    SELECT {group_keys}, count(*) AS n_values,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM finite GROUP BY ALL
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM finite JOIN quartiles USING ({group_keys})
)"""


CHANNEL_QUARTILES = f"{fences_cte('machine_id, channel')} SELECT * FROM quartiles"

CHANNEL_BOX_SUMMARY = f"""{fences_cte("channel")}
SELECT channel, q1, q2, q3,
       min(v) FILTER (v >= lower_fence) AS whisker_low, max(v) FILTER (v <= upper_fence) AS whisker_high,
       count(*) FILTER (v < lower_fence) AS n_below, count(*) FILTER (v > upper_fence) AS n_above
FROM fenced GROUP BY ALL"""

VIBRATION_OUTLIERS = f"""{fences_cte("machine_id, channel")}
SELECT machine_id, channel,
       row_number() OVER (PARTITION BY machine_id, channel ORDER BY ts NULLS LAST, reading_id) - 1 AS row_index,
       reading_id, v AS reading_value
FROM fenced QUALIFY v <= lower_fence OR v >= upper_fence"""

STREAM_OUTLIER_ALERTS = f"""{fences_cte("machine_id, channel")}
SELECT reading_id, channel, machine_id, v AS reading_value, if(v <= lower_fence, 'low', 'high') AS side
FROM fenced WHERE v <= lower_fence OR v >= upper_fence"""

_READINGS_WITH_MODE = """(
    SELECT r.*, mill_mode
    FROM (FROM vibration_readings WHERE ts IS NOT NULL) r
    ASOF JOIN (
        FROM milling_modes WHERE debut_prog_mode IS NOT NULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY machine_id, debut_prog_mode)
    ) m ON r.machine_id = m.machine_id AND ts >= debut_prog_mode
)"""

VIBRATION_BY_MODE = f"""{fences_cte("mill_mode, channel", _READINGS_WITH_MODE)}
SELECT mill_mode, channel, n_values, q1, q3,
       count(*) FILTER (v <= lower_fence OR v >= upper_fence) AS n_outliers
FROM fenced GROUP BY ALL"""

CHANNEL_HISTOGRAM = f"""{_finite_values_cte()}, ends AS (
    SELECT channel, min(v) AS lo, max(v) AS hi FROM finite GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(if(hi > lo, 20, 1)))::INT AS bin_no FROM ends
), binned AS (
    SELECT channel, v, if(hi > lo, least(floor(20 * (v - lo) / (hi - lo)), 19), 0) AS bin_no
    FROM finite JOIN ends USING (channel)
)
SELECT channel, bins.bin_no, lo + bins.bin_no * (hi - lo) / 20 AS bin_lower,
       lo + (bins.bin_no + 1) * (hi - lo) / 20 AS bin_upper, count(v) AS n_values
FROM bins LEFT JOIN binned USING (channel, bin_no) GROUP BY ALL"""

CHANNEL_DENSITY = f"""{_finite_values_cte()}, grid AS (
    SELECT channel, h, point_no::INT AS point_no, lo + point_no * (hi - lo) / 99 AS x
    FROM (
        SELECT channel, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM finite GROUP BY ALL HAVING hi > lo
    ), range(100) points(point_no)
), curve AS (
    SELECT channel, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN finite USING (channel) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curve"""

_FILLED_CHANNELS = ", ".join(
    f"last_value(CASE WHEN isfinite(value_{channel}) THEN value_{channel} END IGNORE NULLS) OVER w AS value_{channel}"
    for channel in "abcd"
)

FORWARD_FILL_CHANNELS = f"""
SELECT reading_id, machine_id, ts, {_FILLED_CHANNELS}
FROM vibration_readings WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY machine_id ORDER BY ts, reading_id)"""

VIBRATION_EVERY_HUNDREDTH = """
SELECT machine_id, feed,
       row_number() OVER (PARTITION BY machine_id, feed ORDER BY ts, reading_id) - 1 AS row_index,
       reading_id, ts
FROM vibration_readings WHERE ts IS NOT NULL QUALIFY row_index % 100 = 0"""

VIBRATION_SORTED_EXPORT = """
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, reading_id) - 1 AS row_index, reading_id, ts
FROM vibration_readings"""

STREAM_VIBRATION_MINUTE_STATS = f"""{_finite_values_cte()}
SELECT machine_id, channel, date_trunc('minute', ts) AS minute_start,
       count(*) AS n_values, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM finite WHERE ts IS NOT NULL GROUP BY ALL"""
