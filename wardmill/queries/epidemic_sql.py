"""Reference DuckDB SQL for ``queries.epidemic``. Tests compare each query's result with its SQL equivalent."""

EPIDEMIC_SNAPSHOT_UPSERT = """
SELECT DISTINCT * FROM epidemic_patients
QUALIFY published = max(published) OVER (PARTITION BY reg, cl_age90, jour)"""

_CURRENT = f"""
WITH counts AS (
    FROM ({EPIDEMIC_SNAPSHOT_UPSERT}) WHERE cl_age90 = 0
), totals AS (
    SELECT jour, count(*) AS n_regions, sum(coalesce(hosp, 0))::BIGINT AS hosp,
           sum(coalesce(rea, 0))::BIGINT AS rea, sum(coalesce(dc, 0))::BIGINT AS dc
    FROM counts GROUP BY jour
)"""

_NAMED = f"""{_CURRENT}, named AS (
    SELECT reg, jour, nom_reg, hosp, rea, dc
    FROM counts
    LEFT JOIN (SELECT DISTINCT num_reg, nom_reg FROM epidemic_incidence WHERE nom_reg <> '') ON reg = num_reg
)"""

EPIDEMIC_DAILY_TOTALS = f"""{_CURRENT}
SELECT jour, hosp, rea, dc, hosp / nullif(rea, 0) AS hosp_per_rea FROM totals"""

STREAM_EPIDEMIC_DAILY_TOTALS = f"{_CURRENT} SELECT * FROM totals"

EPIDEMIC_NAMED_REGIONS = f"{_NAMED} SELECT * FROM named"

EPIDEMIC_REGIONAL_SERIES = f"""{_NAMED}, dense AS (
    SELECT nom_reg, jour, sum(coalesce(rea, 0))::BIGINT AS rea
    FROM (SELECT DISTINCT nom_reg FROM named WHERE nom_reg IS NOT NULL)
    JOIN (SELECT jour FROM totals) ON true
    LEFT JOIN named USING (nom_reg, jour)
    GROUP BY ALL
)
SELECT *, (sum(rea) OVER w - rea)::BIGINT AS stack_lower, (sum(rea) OVER w)::BIGINT AS stack_upper
FROM dense WINDOW w AS (PARTITION BY jour ORDER BY nom_reg)"""

REGIONAL_SERIES_ARRAYS = f"""{_CURRENT}
SELECT reg, min(jour) AS first_day, max(jour) AS last_day, list(coalesce(rea, 0) ORDER BY jour) AS rea_series
FROM (SELECT DISTINCT reg FROM counts)
JOIN (SELECT jour FROM totals) ON true
LEFT JOIN counts USING (reg, jour)
GROUP BY reg"""

INCIDENCE_CSV_DIALECT = r"""
SELECT CASE WHEN regexp_full_match(jour, '\d\d/\d\d/\d{4}') AND jour NOT LIKE '%0000'
            THEN try_strptime(jour, '%d/%m/%Y')::DATE END AS jour,
       nullif(regexp_replace(nom_reg, '[^\x00-\xff]', '?', 'g'), '') AS nom_reg, num_reg, incid_rea
FROM epidemic_incidence"""
