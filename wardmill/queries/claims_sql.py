"""DuckDB reference SQL for ``queries.claims``. Tests compare each query's result with its SQL equivalent."""

from wardmill.plans.claims import REGIONS
from wardmill.queries.epidemic_sql import EPIDEMIC_DAILY_TOTALS

_STAYS = """
WITH double_counted AS (
    SELECT id::VARCHAR AS eta_num FROM range(990000001, 990000047) ids(id)
), dated AS (
    SELECT *, CASE WHEN ent_dat % 10000 >= 1 AND ent_dat < 100000000
                   THEN try_strptime(printf('%d/%d/%04d', ent_dat // 1000000, ent_dat // 10000 % 100,
                                            ent_dat % 10000), '%d/%m/%Y')::DATE END AS entry
    FROM hospital_stays
), valid AS (
    SELECT eta_num, rsa_num, coalesce(bool_or(ent_mod = 8 AND ent_prv = 5), false) AS urgent, min(entry) AS entry
    FROM dated ANTI JOIN double_counted USING (eta_num)
    WHERE coalesce(grg_ghm, '') NOT LIKE '90%' GROUP BY ALL
), facilities AS (
    SELECT eta_num, count(*) AS nb_sej, count(*) FILTER (urgent) AS nb_urg_hosp FROM valid GROUP BY ALL
)"""

_VOLUMES = """volumes AS (
    SELECT eta_num, sum(coalesce(nbr_exe_act, 0))::BIGINT AS nb_act
    FROM hospital_acts JOIN valid USING (eta_num, rsa_num) WHERE cdc_act = 'AAFA003' GROUP BY ALL
)"""

_VISITS = """visits AS (
    SELECT eta_num, sector, sum(coalesce(act_nbr, 0))::BIGINT AS nb_urg_ext
    FROM outpatient_billing
    WHERE act_cod = 'ATU' AND NOT (sector <> 'private' AND eta_num IN (FROM double_counted)) GROUP BY ALL
)"""

_EXTRACT = f"""{_STAYS}, codes AS (
    SELECT DISTINCT cdc_act FROM hospital_acts JOIN valid USING (eta_num, rsa_num)
    WHERE cdc_act IS NOT NULL ORDER BY cdc_act LIMIT 100
), detail AS (
    SELECT cdc_act, eta_num || '_' || rsa_num AS stay_key, eta_num,
           {list(REGIONS)}[try_cast(regexp_extract(eta_num, '[0-9]$') AS INT) + 1] AS reg_name,
           ent_dat, month(entry)::INT AS ent_month, day(entry)::INT AS ent_day
    FROM hospital_acts JOIN codes USING (cdc_act) LEFT JOIN dated USING (eta_num, rsa_num)
), report AS (
    SELECT reg_name, ent_month, count(*) AS n_acts
    FROM detail WHERE reg_name IS NOT NULL AND ent_month IS NOT NULL GROUP BY ALL
), months AS (
    SELECT number::INT AS ent_month FROM range(1, 13) numbers(number)
)"""

STAYS_PER_FACILITY = f"{_STAYS} SELECT eta_num, nb_sej FROM facilities"

STREAM_STAYS_PER_FACILITY = f"{_STAYS} SELECT * FROM facilities"

EMERGENCY_ADMISSIONS = (
    f"{_STAYS} SELECT eta_num, nb_urg_hosp FROM facilities WHERE nb_urg_hosp > 0"
)

EMERGENCY_VISITS = f"""{_STAYS}, {_VISITS}
SELECT eta_num, coalesce(sector, 'none') AS sector,
       coalesce(nb_urg_ext, 0) AS nb_urg_ext, coalesce(nb_urg_hosp, 0) AS nb_urg_hosp
FROM visits FULL JOIN (FROM facilities WHERE nb_urg_hosp > 0) USING (eta_num)"""

PROCEDURE_VOLUME = f"{_STAYS}, {_VOLUMES} SELECT * FROM volumes"

STREAM_PROCEDURE_VOLUME = PROCEDURE_VOLUME

FACILITY_ACTIVITY_REPORT = f"""{_STAYS}, {_VOLUMES}, {_VISITS}
SELECT eta_num, coalesce(nb_sej, 0) AS nb_sej, coalesce(nb_urg_hosp, 0) AS nb_urg_hosp,
       coalesce(nb_urg_ext, 0) AS nb_urg_ext, coalesce(nb_act, 0) AS nb_act
FROM facilities LEFT JOIN volumes USING (eta_num)
FULL JOIN (SELECT eta_num, sum(nb_urg_ext)::BIGINT AS nb_urg_ext FROM visits GROUP BY ALL) USING (eta_num)"""

PROCEDURE_REACH = f"""{_STAYS}
SELECT cdc_act, count(*) AS n_acts, count(DISTINCT (eta_num, rsa_num)) AS nb_sej,
       count(DISTINCT eta_num) AS n_facilities
FROM hospital_acts JOIN valid USING (eta_num, rsa_num) WHERE cdc_act IS NOT NULL GROUP BY ALL"""

STAYS_PER_PROCEDURE = f"SELECT cdc_act, nb_sej FROM ({PROCEDURE_REACH})"

CLAIMS_ACT_AUDIT = f"""{_STAYS}
SELECT eta_num, status, count(*) AS n_acts, count(DISTINCT rsa_num) AS n_stays
FROM (
    SELECT eta_num, rsa_num, CASE WHEN eta_num IN (FROM double_counted) THEN 'double_counted'
                                  WHEN known IS NULL THEN 'no_stay'
                                  WHEN urgent IS NULL THEN 'error_stay'
                                  ELSE 'valid' END AS status
    FROM hospital_acts LEFT JOIN valid USING (eta_num, rsa_num)
    LEFT JOIN (SELECT DISTINCT eta_num, rsa_num, true AS known FROM hospital_stays) USING (eta_num, rsa_num)
) GROUP BY ALL"""

PROCEDURE_ACT_EXTRACT = f"{_EXTRACT} SELECT * FROM detail"

PROCEDURES_BY_REGION_MONTH = f"{_EXTRACT} SELECT * FROM report"

_REGION_CELLS = ", ".join(
    f"sum(if(reg_name = '{region}', n_acts, 0))::BIGINT AS {region.lower().replace('-', '_')}"
    for region in REGIONS
)

PROCEDURES_MONTH_BY_REGION_WIDE = f"""{_EXTRACT}
SELECT ent_month, {_REGION_CELLS} FROM months LEFT JOIN report USING (ent_month) GROUP BY ent_month"""

PROCEDURES_MONTH_BY_REGION_STACKED = f"""{_EXTRACT}, dense AS (
    SELECT reg_name, ent_month, coalesce(n_acts, 0) AS n_acts
    FROM (SELECT DISTINCT reg_name FROM report) JOIN months ON true LEFT JOIN report USING (reg_name, ent_month)
)
SELECT *, (sum(n_acts) OVER w - n_acts)::BIGINT AS stack_lower, (sum(n_acts) OVER w)::BIGINT AS stack_upper
FROM dense WINDOW w AS (PARTITION BY ent_month ORDER BY reg_name)"""

PROCEDURES_AGAINST_INTENSIVE_CARE = f"""{_STAYS}, acts AS (
    SELECT date_trunc('month', entry)::DATE AS month_start, count(*) AS n_acts
    FROM hospital_acts JOIN valid USING (eta_num, rsa_num) WHERE entry IS NOT NULL GROUP BY ALL
), beds AS (
    SELECT date_trunc('month', jour)::DATE AS month_start, sum(rea) / count(*) AS mean_rea
    FROM ({EPIDEMIC_DAILY_TOTALS}) GROUP BY ALL
)
SELECT month_start, coalesce(n_acts, 0) AS n_acts, mean_rea FROM acts FULL JOIN beds USING (month_start)"""

CLAIMS_COPY_TABLES = """
SELECT table_name, eta_num, count(*) AS n_rows, count(DISTINCT nullif(code, '')) AS n_codes
FROM (
    SELECT 'A' AS table_name, eta_num, cdc_act AS code FROM hospital_acts
    UNION ALL SELECT 'B', eta_num, grg_ghm FROM hospital_stays
    UNION ALL SELECT 'FB', eta_num, act_cod FROM outpatient_billing WHERE sector = 'private'
    UNION ALL SELECT 'FBSTC', eta_num, act_cod FROM outpatient_billing WHERE sector <> 'private'
) GROUP BY ALL"""

_STAY_COLUMN_TYPES = {
    "eta_num": "string",
    "rsa_num": "bigint",
    "grg_ghm": "string",
    "ent_mod": "int",
    "ent_prv": "int",
    "ent_dat": "bigint",
}

STAYS_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, "
    f"count({name}) AS n_filled, count(DISTINCT {name}) AS n_distinct FROM hospital_stays"
    for name, data_type in _STAY_COLUMN_TYPES.items()
)

ACT_EXTRACT_COVERAGE = f"""{_EXTRACT}, counts AS (
    SELECT 'code' AS dimension, count(DISTINCT cdc_act) AS n_known,
           (SELECT count(DISTINCT cdc_act) FROM detail) AS n_reached
    FROM hospital_acts JOIN valid USING (eta_num, rsa_num)
    UNION ALL
    SELECT 'facility', count(*), (SELECT count(DISTINCT eta_num) FROM detail)
    FROM (SELECT eta_num FROM hospital_stays UNION SELECT eta_num FROM hospital_acts
          UNION SELECT eta_num FROM outpatient_billing)
)
SELECT *, n_reached / nullif(n_known, 0) AS share FROM counts"""
