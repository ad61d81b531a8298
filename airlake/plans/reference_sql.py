"""Reference SQL for the report jobs, as DuckDB statements over the lake's tables.

Each constant states, in plain SQL over the tables ``raw_readings``,
``sensor_logs``, ``stations`` and ``measurements`` (registered as views), what
the job of the same name returns. It is a second, independent statement of the
job's result: pairs are materialised and summed directly, means and shares are
rounded with integer arithmetic. Tests run both and compare.
"""

from __future__ import annotations

# Accepted text shapes (RE2 syntax, whole-string matches).
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_UTC = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_LOCAL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"
_WALL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _ratio(num: str, den: str, digits: int) -> str:
    """num / den (integers, den >= 0) rounded half away from zero to ``digits`` places."""
    m = 10**digits
    return (
        f"(CASE WHEN ({den}) > 0 THEN (sign({num}) * ((2 * abs({num}) * {m} + ({den})) // (2 * ({den}))))::DOUBLE"
        f" / {m} END)"
    )


def _units(v: str, scale: int) -> str:
    return f"round(({v}) * {10**scale})::HUGEINT"


def _mean(v: str, digits: int, scale: int = 1) -> str:
    return _ratio(f"sum({_units(v, scale)})", f"count({v}) * {10**scale}", digits)


def _exact_mean(v: str, scale: int = 1) -> str:
    return f"(sum({_units(v, scale)})::DOUBLE / {10**scale}) / nullif(count({v}), 0)"


def _pct(part: str, whole: str) -> str:
    return _ratio(f"(({part})::HUGEINT * 100)", f"({whole})::HUGEINT", 1)


def _stddev(v: str) -> str:
    n = f"count({v})::HUGEINT"
    s1 = f"sum({_units(v, 1)})"
    s2 = f"sum({_units(v, 1)} * {_units(v, 1)})"
    return (
        f"CASE WHEN count({v}) >= 2 THEN sqrt((({n} * {s2} - {s1} * {s1})::DOUBLE / 100)"
        f" / (count({v})::DOUBLE * (count({v}) - 1)::DOUBLE)) END"
    )


# Landed lines of both layouts, latest copy per landing key, cleaned into trusted rows.
TRUSTED_CTES = f"""
lines AS (
    SELECT location_id, location_name, parameter, value, unit, datetimeUtc, datetimeLocal, timezone,
           latitude, longitude, country_iso, isMobile, isMonitor, owner_name, provider, file_path, landed_at
    FROM raw_readings
    UNION ALL BY NAME
    SELECT location_id, location_name, parameter, value, unit, datetimeUtc, datetimeLocal, timezone,
           latitude, longitude, owner_name, provider, file_path, landed_at
    FROM sensor_logs
),
latest AS (
    SELECT l.* FROM lines l
    JOIN (SELECT file_path, max(landed_at) AS landed_at FROM lines GROUP BY file_path) m
      ON l.file_path = m.file_path AND l.landed_at = m.landed_at
),
trusted AS (
    SELECT
        CASE WHEN regexp_full_match(trim(location_id), '{_INTEGER}')
             THEN TRY_CAST(trim(location_id) AS BIGINT) END AS location_id,
        location_name,
        CASE WHEN parameter = 'relativehumidity' THEN 'relative_humidity' ELSE parameter END AS parameter,
        round({_num('value')}, 1) AS value,
        unit,
        timezone,
        {_num('latitude')} AS latitude,
        {_num('longitude')} AS longitude,
        owner_name,
        provider,
        CASE WHEN regexp_full_match(datetimeUtc, '{_UTC}')
             THEN timezone('UTC', try_strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ')) END AS datetime_utc,
        CASE WHEN regexp_full_match(datetimeLocal, '{_LOCAL}')
             THEN try_strptime(substr(datetimeLocal, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS datetime_local
    FROM latest
    WHERE location_id IS DISTINCT FROM 'location_id'
),
pm25 AS (SELECT * FROM trusted WHERE parameter = 'pm25')"""

# Export lines only, staged: text kept, numbers parsed, no rounding.
STAGED_CTES = f"""
latest_export AS (
    SELECT l.* FROM raw_readings l
    JOIN (SELECT file_path, max(landed_at) AS landed_at FROM raw_readings GROUP BY file_path) m
      ON l.file_path = m.file_path AND l.landed_at = m.landed_at
),
staged AS (
    SELECT location_id, location_name, parameter, {_num('value')} AS value, unit, datetimeUtc, datetimeLocal,
           timezone, {_num('latitude')} AS latitude, {_num('longitude')} AS longitude, owner_name, provider
    FROM latest_export
    WHERE location_id IS DISTINCT FROM 'location_id'
)"""


def _with_trusted(body: str) -> str:
    return f"WITH {TRUSTED_CTES}\n{body}"


def _pairs(x: str, y: str, xa: str, ya: str) -> str:
    return f"""
SELECT a.location_id, a.datetime_utc, a.datetime_local, a.value AS {xa}, b.value AS {ya}
FROM trusted a JOIN trusted b
  ON a.location_id = b.location_id AND a.datetime_utc = b.datetime_utc
WHERE a.parameter = '{x}' AND b.parameter = '{y}'"""


def _complete_pairs(x: str, y: str) -> str:
    return f"""complete AS (
    SELECT a.location_id, {_units('a.value', 1)} AS x, {_units('b.value', 1)} AS y
    FROM trusted a JOIN trusted b
      ON a.location_id = b.location_id AND a.datetime_utc = b.datetime_utc
    WHERE a.parameter = '{x}' AND b.parameter = '{y}' AND a.value IS NOT NULL AND b.value IS NOT NULL
),
sums AS (
    SELECT {{by}} count(*)::HUGEINT AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy,
           sum(x * y) AS sxy
    FROM complete {{group}}
),
spread AS (
    SELECT *, n * sxx - sx * sx AS vx, n * syy - sy * sy AS vy, n * sxy - sx * sy AS cxy FROM sums
)"""


def _corr(x: str, y: str, by: str = "") -> str:
    ctes = _complete_pairs(x, y).format(by=f"{by}, " if by else "", group=f"GROUP BY {by}" if by else "")
    r = "CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy::DOUBLE / sqrt(vx::DOUBLE * vy::DOUBLE) END"
    sel = f"{by}, " if by else ""
    return _with_trusted(f""",
{ctes},
corr AS (SELECT {sel}coalesce(n, 0)::BIGINT AS n, {r} AS r FROM spread)
SELECT {sel}n, r,
       CASE WHEN abs(r) >= 0.7 THEN 'fuerte' WHEN abs(r) >= 0.5 THEN 'moderada'
            WHEN r IS NOT NULL THEN 'débil' END AS strength
FROM corr""")


def _ols(x: str, y: str, by: str = "") -> str:
    ctes = _complete_pairs(x, y).format(by=f"{by}, " if by else "", group=f"GROUP BY {by}" if by else "")
    ok = "n >= 2 AND vx > 0"
    slope = f"CASE WHEN {ok} THEN cxy::DOUBLE / vx::DOUBLE END"
    sel = f"{by}, " if by else ""
    return _with_trusted(f""",
{ctes},
fit AS (SELECT *, {slope} AS slope FROM spread)
SELECT {sel}coalesce(n, 0)::BIGINT AS n, slope,
       CASE WHEN {ok} THEN (sy::DOUBLE - slope * sx::DOUBLE) / (n::DOUBLE * 10) END AS intercept,
       CASE WHEN {ok} AND vy > 0 THEN least(1.0, cxy::DOUBLE * cxy::DOUBLE / (vx::DOUBLE * vy::DOUBLE)) END AS r2
FROM fit""")


def _hour_groups(mean_digits, extreme_digits, rows="pm25", keys="hour(datetime_local)::INTEGER AS hour",
                 group="1"):
    mean = _exact_mean("value") if mean_digits is None else _mean("value", mean_digits)
    mx = "max(value)" if extreme_digits is None else f"round(max(value), {extreme_digits})"
    mn = "min(value)" if extreme_digits is None else f"round(min(value), {extreme_digits})"
    return f"SELECT {keys}, {mean} AS mean, {mx} AS max, {mn} AS min, count(*) AS samples, count(value) AS n FROM {rows} GROUP BY {group}"


def _period(labels: tuple[str, str]) -> str:
    day, night = labels
    return f"CASE WHEN hour(datetime_local) BETWEEN 6 AND 17 THEN '{day}' ELSE '{night}' END"


PAIR_TEMPERATURE_PM25 = _with_trusted(_pairs("temperature", "pm25", "temperatura", "pm25") + "\nORDER BY datetime_local")
PAIR_HUMIDITY_UM003 = _with_trusted(
    _pairs("relative_humidity", "um003", "humedad_relativa", "particulas_um003") + "\nORDER BY datetime_local"
)
PAIR_TEMPERATURE_PM25_BY_TIME = _with_trusted("""
SELECT a.datetime_utc, a.location_id AS temperature_location_id, b.location_id AS pm25_location_id,
       round(a.value, 1) AS temperatura, round(b.value, 1) AS pm25
FROM trusted a JOIN trusted b ON a.datetime_utc = b.datetime_utc
WHERE a.parameter = 'temperature' AND b.parameter = 'pm25'""")
PAIR_HUMIDITY_UM003_BY_TIME = _with_trusted("""
SELECT a.datetime_utc, a.location_id AS humidity_location_id, b.location_id AS um003_location_id,
       round(a.value, 1) AS humedad_relativa, round(b.value, 0) AS particulas_um003
FROM trusted a JOIN trusted b ON a.datetime_utc = b.datetime_utc
WHERE a.parameter = 'relative_humidity' AND b.parameter = 'um003'""")
CORR_TEMPERATURE_PM25 = _corr("temperature", "pm25")
CORR_HUMIDITY_UM003 = _corr("relative_humidity", "um003")
STATION_CORR_TEMPERATURE_PM25 = _corr("temperature", "pm25", "location_id")
OLS_TEMPERATURE_PM25 = _ols("temperature", "pm25")
OLS_HUMIDITY_UM003 = _ols("relative_humidity", "um003")
STATION_OLS_TEMPERATURE_PM25 = _ols("temperature", "pm25", "location_id")
TRENDLINE_POINTS = _with_trusted(f""",
{_complete_pairs('temperature', 'pm25').format(by='', group='')},
line AS (SELECT CASE WHEN n >= 2 AND vx > 0 THEN cxy::DOUBLE / vx::DOUBLE END AS slope, sx, sy, n FROM spread),
fit AS (SELECT slope, (sy::DOUBLE - slope * sx::DOUBLE) / (n::DOUBLE * 10) AS intercept FROM line)
SELECT a.location_id, a.datetime_utc, a.value AS x, b.value AS y, fit.intercept + fit.slope * a.value AS fitted
FROM trusted a JOIN trusted b ON a.location_id = b.location_id AND a.datetime_utc = b.datetime_utc, fit
WHERE a.parameter = 'temperature' AND b.parameter = 'pm25' AND a.value IS NOT NULL AND b.value IS NOT NULL""")

EXCEEDANCE_SUMMARY = _with_trusted(f"""
SELECT count(*) AS total_muestras, count(*) FILTER (WHERE value > 15) AS superan_oms,
       {_pct('count(*) FILTER (WHERE value > 15)', 'count(*)')} AS porcentaje_supera
FROM pm25""")
EXCEEDANCE_GUARDED = _with_trusted(f"""
SELECT count(*) AS total_pm25, count(*) FILTER (WHERE value > 15) AS exceed_oms,
       coalesce({_pct('count(*) FILTER (WHERE value > 15)', 'count(*)')}, 0.0) AS pct
FROM pm25""")
LIMIT_BREAKDOWN = _with_trusted("""
SELECT CASE WHEN value > 15 THEN 'Supera OMS' ELSE 'Dentro del límite' END AS label, count(*) AS count
FROM pm25 GROUP BY 1 ORDER BY count DESC, label""")
HEADLINE_KPIS = _with_trusted(f"""
SELECT {_mean("CASE WHEN parameter = 'pm25' THEN value END", 1)} AS avg_pm25,
       round(max(CASE WHEN parameter = 'pm25' THEN value END), 1) AS max_pm25,
       {_pct("count(*) FILTER (WHERE parameter = 'pm25' AND value > 15)", "count(*) FILTER (WHERE parameter = 'pm25')")} AS pct_exceed,
       {_mean("CASE WHEN parameter = 'temperature' THEN value END", 1)} AS avg_temp
FROM trusted""")
READINGS_ABOVE_LIMIT = _with_trusted("SELECT * FROM pm25 WHERE value > 15")
PREVIEW = _with_trusted("""
SELECT * FROM trusted
ORDER BY location_id NULLS FIRST, parameter NULLS FIRST, datetime_utc NULLS FIRST, value NULLS FIRST,
         location_name NULLS FIRST, unit NULLS FIRST, timezone NULLS FIRST, latitude NULLS FIRST,
         longitude NULLS FIRST, owner_name NULLS FIRST, provider NULLS FIRST, datetime_local NULLS FIRST
LIMIT 10""")
TIME_SERIES = _with_trusted("""
SELECT location_id, datetime_local, parameter, value FROM trusted
WHERE parameter IN ('pm25', 'pm1', 'temperature')
ORDER BY parameter, datetime_local NULLS FIRST, location_id NULLS FIRST""")
STATION_EXCEEDANCE = _with_trusted(f"""
SELECT location_id, count(*) AS samples, count(*) FILTER (WHERE value > 15) AS exceed,
       {_pct('count(*) FILTER (WHERE value > 15)', 'count(*)')} AS pct
FROM pm25 WHERE location_id IS NOT NULL GROUP BY location_id""")
MONTHLY_STATION_EXCEEDANCE = _with_trusted(f"""
SELECT location_id, strftime(datetime_local, '%Y-%m') AS month, count(*) AS samples,
       count(*) FILTER (WHERE value > 15) AS exceed, {_pct('count(*) FILTER (WHERE value > 15)', 'count(*)')} AS pct
FROM pm25 WHERE location_id IS NOT NULL AND datetime_local IS NOT NULL GROUP BY 1, 2""")
DAILY_STATION_MEANS = _with_trusted(f"""
SELECT location_id, parameter, datetime_local::DATE AS day, count(*) AS samples, count(value) AS n,
       {_exact_mean('value')} AS mean, max(value) AS max, min(value) AS min
FROM trusted
WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND datetime_local IS NOT NULL
GROUP BY 1, 2, 3""")
COUNT_BY_PARAMETER = _with_trusted("SELECT parameter, count(*) AS cnt FROM trusted GROUP BY parameter")
PARAMETER_STATS = _with_trusted(f"""
SELECT parameter, count(*) AS count, {_mean('value', 2)} AS mean, round({_stddev('value')}, 2) AS stddev,
       round(min(value), 2) AS min, round(max(value), 2) AS max
FROM trusted GROUP BY parameter ORDER BY parameter""")
STATION_PARAMETER_STATS = _with_trusted(f"""
SELECT location_id, parameter, count(*) AS count, {_mean('value', 2)} AS mean,
       round({_stddev('value')}, 2) AS stddev, round(min(value), 2) AS min, round(max(value), 2) AS max
FROM trusted WHERE location_id IS NOT NULL GROUP BY location_id, parameter""")
HOURLY_RANKING = _with_trusted(f"""
SELECT hora, mean AS pm25_promedio, max AS pm25_maximo, min AS pm25_minimo, samples AS muestras
FROM ({_hour_groups(1, None, keys='hour(datetime_local)::INTEGER AS hora')})
ORDER BY pm25_promedio DESC NULLS LAST, hora NULLS LAST""")
HOURLY_PROFILE = _with_trusted(f"""
SELECT hour, mean AS avg_pm25, max AS max_pm25, min AS min_pm25 FROM ({_hour_groups(2, 2)}) ORDER BY hour""")
HOURLY_ENVELOPE = _with_trusted(f"""
SELECT hour, mean, max, min, 15.0::DOUBLE AS "limit" FROM ({_hour_groups(None, None)}) ORDER BY hour""")
PEAK_HOUR = _with_trusted(f"""
SELECT hour, mean AS avg_pm25 FROM ({_hour_groups(2, 2)})
WHERE hour IS NOT NULL AND mean IS NOT NULL ORDER BY mean DESC, hour LIMIT 1""")
STATION_HOURLY_PROFILE = _with_trusted(f"""
SELECT location_id, parameter, hour, samples, mean AS avg, max, min
FROM ({_hour_groups(2, 2, rows='(SELECT * FROM trusted WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND datetime_local IS NOT NULL)', keys='location_id, parameter, hour(datetime_local)::INTEGER AS hour', group='1, 2, 3')})""")
STATION_PEAK_HOURS = _with_trusted(f"""
SELECT location_id, arg_max(hour, (mean, -hour)) AS hour, max(mean) AS avg_pm25
FROM ({_hour_groups(2, 2, rows='(SELECT * FROM pm25 WHERE location_id IS NOT NULL AND datetime_local IS NOT NULL AND value IS NOT NULL)', keys='location_id, hour(datetime_local)::INTEGER AS hour', group='1, 2')})
GROUP BY location_id""")
DAY_NIGHT_BY_PARAMETER = _with_trusted(f"""
SELECT {_period(('DIA (06-17)', 'NOCHE (18-05)'))} AS periodo, parameter, {_mean('value', 1)} AS valor_promedio,
       max(value) AS maximo, min(value) AS minimo, count(*) AS muestras
FROM trusted WHERE parameter IN ('pm25', 'pm1') GROUP BY 1, 2 ORDER BY parameter, periodo""")
DAY_NIGHT_BRIEF = _with_trusted(f"""
SELECT {_period(('DIA', 'NOCHE'))} AS period, {_mean('value', 2)} AS avg_pm25, round(max(value), 2) AS max_pm25,
       count(*) AS samples
FROM pm25 GROUP BY 1""")
DAY_NIGHT_PROFILE = _with_trusted(f"""
SELECT {_period(('DIA (06-17)', 'NOCHE (18-05)'))} AS period, {_mean('value', 2)} AS avg_pm25,
       round(max(value), 2) AS max_pm25, round(min(value), 2) AS min_pm25, count(*) AS samples
FROM pm25 GROUP BY 1""")
DAY_NIGHT_ENVELOPE = _with_trusted(f"""
SELECT {_period(('DÍA (6-17)', 'NOCHE (18-5)'))} AS period, {_exact_mean('value')} AS mean, max(value) AS max,
       min(value) AS min
FROM pm25 GROUP BY 1""")
STATION_DAY_NIGHT = _with_trusted(f"""
SELECT location_id, parameter, {_period(('DIA (06-17)', 'NOCHE (18-05)'))} AS period, {_mean('value', 2)} AS avg,
       max(value) AS max, min(value) AS min, count(*) AS samples
FROM trusted WHERE location_id IS NOT NULL AND parameter IS NOT NULL GROUP BY 1, 2, 3""")
RAW_HOURLY_RANKING = f"""WITH {STAGED_CTES},
ranked AS (
    SELECT CASE WHEN regexp_full_match(substr(datetimeLocal, 1, 19), '{_WALL}')
                THEN hour(try_strptime(substr(datetimeLocal, 1, 19), '%Y-%m-%dT%H:%M:%S'))::INTEGER END AS hora,
           value
    FROM staged WHERE parameter = 'pm25'
)
SELECT hora, {_mean('value', 1, 6)} AS pm25_promedio, round(max(value), 1) AS pm25_maximo,
       round(min(value), 1) AS pm25_minimo, count(*) AS muestras
FROM ranked GROUP BY hora ORDER BY pm25_promedio DESC NULLS LAST, hora NULLS LAST"""
RAW_EXCEEDANCE_SUMMARY = f"""WITH {STAGED_CTES}
SELECT count(*) AS total_muestras, count(*) FILTER (WHERE value > 15) AS superan_oms,
       {_pct('count(*) FILTER (WHERE value > 15)', 'count(*)')} AS porcentaje_supera
FROM staged WHERE parameter = 'pm25'"""
RAW_QUALITY_BY_FILE = f"""WITH {TRUSTED_CTES}
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE location_id IS NOT DISTINCT FROM 'location_id') AS header_lines,
       count(*) FILTER (WHERE location_id IS DISTINCT FROM 'location_id' AND NOT coalesce(regexp_full_match(trim(location_id), '{_INTEGER}') AND TRY_CAST(trim(location_id) AS BIGINT) IS NOT NULL, false)) AS null_location_id,
       count(*) FILTER (WHERE location_id IS DISTINCT FROM 'location_id' AND ({_num('value')}) IS NULL) AS null_value,
       count(*) FILTER (WHERE location_id IS DISTINCT FROM 'location_id' AND NOT coalesce(regexp_full_match(datetimeUtc, '{_UTC}') AND try_strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false)) AS null_datetime_utc,
       count(*) FILTER (WHERE location_id IS DISTINCT FROM 'location_id' AND NOT coalesce(regexp_full_match(datetimeLocal, '{_LOCAL}') AND try_strptime(substr(datetimeLocal, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)) AS null_datetime_local,
       count(*) FILTER (WHERE location_id IS DISTINCT FROM 'location_id' AND NOT coalesce(parameter IN ('pm25', 'pm1', 'temperature', 'relativehumidity', 'um003'), false)) AS unknown_parameter
FROM latest GROUP BY file_path"""
DUPLICATE_READINGS = _with_trusted("""
SELECT location_id, parameter, datetime_utc, count(*) AS copies, count(DISTINCT value) AS distinct_values
FROM trusted WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND datetime_utc IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2""")
ORPHAN_MEASUREMENTS = """
SELECT m.* FROM measurements m
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.location_id = m.location_id)"""
ORPHAN_READINGS = _with_trusted("""
SELECT t.* FROM trusted t
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.location_id = t.location_id)""")
CONSTRAINT_VIOLATIONS = """
WITH s AS (
    SELECT count(*) FILTER (WHERE location_id IS NULL) AS a,
           count(location_id) - count(DISTINCT location_id) AS b,
           count(*) FILTER (WHERE location_name IS NULL) AS c,
           count(*) FILTER (WHERE length(location_name) > 255) AS d,
           count(*) FILTER (WHERE latitude IS NULL) AS e,
           count(*) FILTER (WHERE longitude IS NULL) AS f,
           count(*) FILTER (WHERE length(timezone) > 64) AS g,
           count(*) FILTER (WHERE length(country_iso) > 2) AS h,
           count(*) FILTER (WHERE length(owner_name) > 255) AS i,
           count(*) FILTER (WHERE length(provider) > 64) AS j
    FROM stations
), m AS (
    SELECT count(id) - count(DISTINCT id) AS a,
           count(*) FILTER (WHERE location_id IS NULL) AS b,
           count(*) FILTER (WHERE location_id IS NOT NULL
                            AND location_id NOT IN (SELECT location_id FROM stations WHERE location_id IS NOT NULL)) AS c,
           count(*) FILTER (WHERE parameter IS NULL) AS d,
           count(*) FILTER (WHERE length(parameter) > 32) AS e,
           count(*) FILTER (WHERE value IS NULL) AS f,
           count(*) FILTER (WHERE length(unit) > 16) AS g,
           count(*) FILTER (WHERE datetime_utc IS NULL) AS h,
           count(*) FILTER (WHERE datetime_local IS NULL) AS i
    FROM measurements
), k AS (
    SELECT coalesce(sum(c - 1), 0) AS a FROM (
        SELECT count(*) AS c FROM measurements
        WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND datetime_utc IS NOT NULL
        GROUP BY location_id, parameter, datetime_utc)
)
SELECT rule, violations::BIGINT AS violations FROM (
    SELECT 1 AS o, 'stations.location_id.not_null' AS rule, a AS violations FROM s UNION ALL
    SELECT 2, 'stations.location_id.unique', b FROM s UNION ALL
    SELECT 3, 'stations.location_name.not_null', c FROM s UNION ALL
    SELECT 4, 'stations.location_name.max_255', d FROM s UNION ALL
    SELECT 5, 'stations.latitude.not_null', e FROM s UNION ALL
    SELECT 6, 'stations.longitude.not_null', f FROM s UNION ALL
    SELECT 7, 'stations.timezone.max_64', g FROM s UNION ALL
    SELECT 8, 'stations.country_iso.max_2', h FROM s UNION ALL
    SELECT 9, 'stations.owner_name.max_255', i FROM s UNION ALL
    SELECT 10, 'stations.provider.max_64', j FROM s UNION ALL
    SELECT 11, 'measurements.id.unique', a FROM m UNION ALL
    SELECT 12, 'measurements.location_id.not_null', b FROM m UNION ALL
    SELECT 13, 'measurements.location_id.references', c FROM m UNION ALL
    SELECT 14, 'measurements.parameter.not_null', d FROM m UNION ALL
    SELECT 15, 'measurements.parameter.max_32', e FROM m UNION ALL
    SELECT 16, 'measurements.value.not_null', f FROM m UNION ALL
    SELECT 17, 'measurements.unit.max_16', g FROM m UNION ALL
    SELECT 18, 'measurements.datetime_utc.not_null', h FROM m UNION ALL
    SELECT 19, 'measurements.datetime_local.not_null', i FROM m UNION ALL
    SELECT 20, 'measurements.natural_key.unique', a FROM k
) ORDER BY o"""
STATION_DIMENSION = f"""WITH {TRUSTED_CTES},
body AS (
    SELECT CASE WHEN regexp_full_match(trim(location_id), '{_INTEGER}')
                THEN TRY_CAST(trim(location_id) AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(datetimeUtc, '{_UTC}')
                THEN try_strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
           *
    FROM latest WHERE location_id IS DISTINCT FROM 'location_id'
),
pick AS (
    SELECT *, row_number() OVER (
               PARTITION BY id
               ORDER BY ts DESC NULLS LAST, landed_at DESC, location_name DESC NULLS LAST,
                        -- Full ties: the remaining columns in order, greatest first, NULL lowest.
                        timezone DESC NULLS LAST, country_iso DESC NULLS LAST, owner_name DESC NULLS LAST,
                        provider DESC NULLS LAST, {_num('latitude')} DESC NULLS LAST,
                        {_num('longitude')} DESC NULLS LAST, isMobile DESC NULLS LAST,
                        isMonitor DESC NULLS LAST) AS rn
    FROM body WHERE id IS NOT NULL
)
SELECT id AS location_id, location_name,
       TRY_CAST(round({_num('latitude')}, 6) AS DECIMAL(10, 6)) AS latitude,
       TRY_CAST(round({_num('longitude')}, 6) AS DECIMAL(10, 6)) AS longitude,
       timezone, country_iso, owner_name, provider,
       coalesce(isMobile = 'true', false) AS is_mobile, coalesce(isMonitor = 'true', false) AS is_monitor,
       (SELECT max(landed_at) FROM latest) AS created_at
FROM pick WHERE rn = 1"""
PARQUET_SCAN = _with_trusted("SELECT * FROM trusted")
CATALOG_TRUSTED_TABLE = COUNT_BY_PARAMETER
PARAMETER_EXPORT_JSON = _with_trusted("SELECT 'pm25' AS parameter, count(*) AS count FROM pm25")
RAW_TO_TRUSTED = PARQUET_SCAN
JDBC_ROUND_TRIP = "SELECT * FROM measurements"
CSV_SCAN_RECURSIVE = f"""WITH {STAGED_CTES}
SELECT location_id, location_name, parameter, value, unit, datetimeUtc, datetimeLocal, timezone, latitude,
       longitude, country_iso, isMobile, isMonitor, owner_name, provider
FROM latest_export"""
CSV_STAGE_TABLE = f"WITH {STAGED_CTES}\nSELECT * FROM staged"
UNION_RAW_LAYOUTS = f"""WITH {TRUSTED_CTES}
SELECT location_id, location_name, parameter, value, unit, datetimeUtc, datetimeLocal, timezone, latitude,
       longitude, country_iso, isMobile, isMonitor, owner_name, provider
FROM latest"""
INCREMENTAL_INGEST = """
SELECT l.location_id, l.location_name, l.parameter, l.value, l.unit, l.datetimeUtc, l.datetimeLocal, l.timezone,
       l.latitude, l.longitude, l.country_iso, l.isMobile, l.isMonitor, l.owner_name, l.provider, l.file_path,
       l.landed_at
FROM raw_readings l
JOIN (SELECT file_path, max(landed_at) AS landed_at FROM raw_readings GROUP BY file_path) m
  ON l.file_path = m.file_path AND l.landed_at = m.landed_at"""
RAW_LANDING_DATED = """
WITH uploads AS (
    SELECT file_path, landed_at, count(*) AS line_count FROM raw_readings GROUP BY 1, 2
    UNION ALL
    SELECT file_path, landed_at, count(*) AS line_count FROM sensor_logs GROUP BY 1, 2
),
named AS (
    SELECT timezone('UTC', landed_at)::DATE AS ingest_date, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
           landed_at, line_count
    FROM uploads
)
SELECT ingest_date, file_name, landed_at, line_count FROM named
QUALIFY row_number() OVER (PARTITION BY ingest_date, file_name ORDER BY landed_at DESC) = 1"""

# Single-operator jobs.
_BODY = f"""WITH {TRUSTED_CTES},
body AS (
    SELECT location_id, location_name, parameter, value, unit, datetimeUtc, datetimeLocal, timezone, latitude,
           longitude, country_iso, isMobile, isMonitor, owner_name, provider
    FROM latest WHERE location_id IS DISTINCT FROM 'location_id'
)"""
DROP_HEADER_ROWS = f"{_BODY}\nSELECT * FROM body"
CAST_TYPES = f"""{_BODY}
SELECT CASE WHEN regexp_full_match(trim(location_id), '{_INTEGER}') THEN TRY_CAST(trim(location_id) AS BIGINT) END
           AS location_id,
       location_name, parameter, {_num('value')} AS value, unit, datetimeUtc, datetimeLocal, timezone,
       {_num('latitude')} AS latitude, {_num('longitude')} AS longitude, country_iso, isMobile, isMonitor,
       owner_name, provider
FROM body"""
NORMALIZE_PARAMETER = f"""{_BODY}
SELECT location_id, location_name,
       CASE WHEN parameter = 'relativehumidity' THEN 'relative_humidity' ELSE parameter END AS parameter,
       value, unit, datetimeUtc, datetimeLocal, timezone, latitude, longitude, country_iso, isMobile, isMonitor,
       owner_name, provider
FROM body"""
TRUSTED_PROJECTION = TRUSTED_CTES.replace("round(" + _num("value") + ", 1) AS value", _num("value") + " AS value")
TRUSTED_PROJECTION = f"WITH {TRUSTED_PROJECTION}\nSELECT * FROM trusted"
ROUND_VALUES = PARQUET_SCAN
PARSE_UTC_TIMESTAMP = f"""{_BODY}
SELECT datetimeUtc, CASE WHEN regexp_full_match(datetimeUtc, '{_UTC}')
                         THEN timezone('UTC', try_strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ')) END AS datetime_utc
FROM body"""
PARSE_LOCAL_TIMESTAMP = f"""{_BODY}
SELECT datetimeLocal, CASE WHEN regexp_full_match(datetimeLocal, '{_LOCAL}')
                           THEN try_strptime(substr(datetimeLocal, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS datetime_local
FROM body"""
LOCAL_HOUR = _with_trusted("SELECT datetime_local, hour(datetime_local)::INTEGER AS hour FROM trusted")
FILTER_PARAMETER = _with_trusted("SELECT * FROM pm25")
FILTER_PARAMETER_SET = _with_trusted("SELECT * FROM trusted WHERE parameter IN ('pm25', 'pm1')")
FILTER_ABOVE_LIMIT = READINGS_ABOVE_LIMIT
SERIES_PROJECTION = _with_trusted("""
SELECT location_id, datetime_utc, value AS temperatura FROM trusted
WHERE parameter = 'temperature' AND location_id IS NOT NULL AND datetime_utc IS NOT NULL""")
LABEL_PERIOD = _with_trusted(f"SELECT *, {_period(('DIA (06-17)', 'NOCHE (18-05)'))} AS period FROM trusted")
LABEL_LIMIT = _with_trusted(
    "SELECT *, CASE WHEN value > 15 THEN 'Supera OMS' ELSE 'Dentro del límite' END AS label FROM pm25"
)
ETL_ROW_COUNT = _with_trusted("SELECT count(*) AS rows FROM trusted")
PARQUET_WRITE_PARTITIONED = _with_trusted("SELECT parameter, count(*) AS rows FROM trusted GROUP BY parameter")
CATALOG_EXTERNAL_TABLE = PARQUET_SCAN

# Monitoring jobs.
DAILY_MEAN_EXCEEDANCE = _with_trusted(f"""
SELECT location_id, datetime_local::DATE AS day, count(*) AS samples, count(value) AS n,
       {_mean('value', 1)} AS daily_mean,
       CASE WHEN count(value) > 0 THEN sum({_units('value', 1)}) > 150 * count(value) END AS exceeds
FROM pm25 WHERE location_id IS NOT NULL AND datetime_local IS NOT NULL
GROUP BY 1, 2""")
STATION_COMPLETENESS = _with_trusted(f"""
SELECT location_id, parameter, timezone('UTC', datetime_utc)::DATE AS day,
       count(DISTINCT date_trunc('hour', datetime_utc)) AS hours,
       {_pct('count(DISTINCT date_trunc(' + "'hour'" + ', datetime_utc))', '24')} AS pct
FROM trusted
WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND datetime_utc IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3""")
LANDING_LATENCY = f"""WITH {TRUSTED_CTES},
files AS (
    SELECT file_path, landed_at, count(*) AS lines,
           max(CASE WHEN regexp_full_match(datetimeUtc, '{_UTC}')
                    THEN timezone('UTC', try_strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ')) END) AS newest_reading
    FROM latest WHERE location_id IS DISTINCT FROM 'location_id'
    GROUP BY 1, 2
)
SELECT file_path, landed_at, lines, newest_reading,
       {_ratio('(epoch_us(landed_at) - epoch_us(newest_reading))::HUGEINT', '3600000000', 2)} AS latency_hours
FROM files"""

# Current readings: the trusted rows with their landing time, one per key.
LANDED_CTES = TRUSTED_CTES.replace("AS datetime_local\n    FROM latest", "AS datetime_local,\n           landed_at\n    FROM latest")
CURATED_CTES = LANDED_CTES + """,
curated AS (
    SELECT * FROM trusted
    WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND value IS NOT NULL AND value <> -999
      AND datetime_utc IS NOT NULL AND datetime_local IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter, datetime_utc ORDER BY landed_at DESC, value DESC,
            -- Ties: the remaining columns in order, greatest first, NULL lowest.
            location_name DESC NULLS LAST, unit DESC NULLS LAST, timezone DESC NULLS LAST, latitude DESC NULLS LAST,
            longitude DESC NULLS LAST, owner_name DESC NULLS LAST, provider DESC NULLS LAST, datetime_local DESC) = 1
)"""
CURATE_READINGS = f"WITH {CURATED_CTES}\nSELECT * FROM curated"
MEASUREMENT_SYNC = f"""WITH {CURATED_CTES},
fitting AS (
    SELECT location_id, parameter, datetime_utc, TRY_CAST(value AS DECIMAL(10, 2)) AS value FROM curated
)
SELECT f.location_id, f.parameter, f.datetime_utc, CASE WHEN count(m.id) = 0 THEN 'insert' ELSE 'update' END AS action,
       f.value, count(m.id) FILTER (m.value IS DISTINCT FROM f.value) AS stale_rows
FROM fitting f LEFT JOIN measurements m
  ON m.location_id = f.location_id AND m.parameter = f.parameter AND m.datetime_utc = f.datetime_utc
WHERE f.value IS NOT NULL
GROUP BY ALL
HAVING count(m.id) = 0 OR stale_rows > 0"""
PM25_EPISODES = f"""WITH {CURATED_CTES},
hourly AS (
    SELECT location_id, floor(epoch_us(datetime_utc) / 3600000000)::BIGINT AS hour, {_exact_mean('value')} AS mean
    FROM curated WHERE parameter = 'pm25' GROUP BY ALL
),
high AS (SELECT *, hour - row_number() OVER (PARTITION BY location_id ORDER BY hour) AS run FROM hourly WHERE mean > 15)
SELECT location_id, to_timestamp(min(hour) * 3600) AS start_hour, to_timestamp(max(hour) * 3600) AS end_hour,
       count(*) AS hours, avg(mean) AS mean, max(mean) AS peak
FROM high GROUP BY location_id, run"""
STATION_DATA_GAPS = _with_trusted("""SELECT location_id, parameter, to_timestamp((before + 1) * 3600) AS gap_start,
       to_timestamp(hour * 3600) AS gap_end, hour - before - 1 AS missing_hours
FROM (
    SELECT *, lag(hour) OVER (PARTITION BY location_id, parameter ORDER BY hour) AS before
    FROM (SELECT DISTINCT location_id, parameter, floor(epoch_us(datetime_utc) / 3600000000)::BIGINT AS hour FROM trusted
          WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND datetime_utc IS NOT NULL AND value IS NOT NULL)
)
WHERE hour > before + 1""")


def _newest(column: str, value: str) -> str:
    return f"""(SELECT v FROM (SELECT {value} AS v, id, ts, landed_at FROM body) b
        WHERE b.id = keys.id AND v IS NOT NULL ORDER BY ts DESC NULLS LAST, landed_at DESC, v DESC LIMIT 1) AS {column}"""


def _landed_text(c: str) -> str:
    return f"nullif(trim({c}), '')"


def _landed_flag(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('true', 'false') THEN trim({c}) = 'true' END"


STATION_REGISTRY_REFRESH = f"""WITH {TRUSTED_CTES},
body AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(location_id), '{_INTEGER}') THEN TRY_CAST(trim(location_id) AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(datetimeUtc, '{_UTC}') THEN try_strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
           landed_at, location_name, owner_name, provider, timezone, country_iso, latitude, longitude, isMobile, isMonitor
    FROM latest WHERE location_id IS DISTINCT FROM 'location_id'
),
keys AS (SELECT DISTINCT id FROM body WHERE id IS NOT NULL),
landed AS (
    SELECT id, {", ".join(_newest(c, _landed_text(c)) for c in ("location_name", "owner_name", "provider", "timezone", "country_iso"))},
           {", ".join(_newest(c, f"TRY_CAST(round({_num(c)}, 6) AS DECIMAL(10, 6))") for c in ("latitude", "longitude"))},
           {_newest("is_mobile", _landed_flag("isMobile"))}, {_newest("is_monitor", _landed_flag("isMonitor"))}
    FROM keys
),
merged AS (
    SELECT coalesce(s.location_id, d.id) AS location_id, coalesce(d.location_name, s.location_name) AS location_name,
           coalesce(d.latitude, s.latitude) AS latitude, coalesce(d.longitude, s.longitude) AS longitude,
           coalesce(s.timezone, d.timezone) AS timezone, coalesce(s.country_iso, d.country_iso) AS country_iso,
           coalesce(d.owner_name, s.owner_name) AS owner_name, coalesce(d.provider, s.provider) AS provider,
           coalesce(s.is_mobile, d.is_mobile, false) AS is_mobile, coalesce(s.is_monitor, d.is_monitor, false) AS is_monitor,
           CASE WHEN s.location_id IS NULL THEN (SELECT max(landed_at) FROM latest) ELSE s.created_at END AS created_at
    FROM stations s FULL JOIN landed d ON s.location_id = d.id
)
SELECT m.*, CASE WHEN s.location_id IS NULL THEN 'new' WHEN (SELECT count(*) FROM (SELECT m.* INTERSECT SELECT s.*)) = 1 THEN 'same'
                 ELSE 'changed' END AS change
FROM merged m LEFT JOIN stations s ON s.location_id = m.location_id
WHERE s.location_id IS NOT NULL OR (m.location_name IS NOT NULL AND m.latitude IS NOT NULL AND m.longitude IS NOT NULL)"""

STATION_HISTORY = f"""WITH {LANDED_CTES},
body AS (
    SELECT location_id AS id, datetime_utc AS ts, landed_at, location_name, timezone, owner_name, provider,
           TRY_CAST(round(latitude, 6) AS DECIMAL(10, 6)) AS latitude, TRY_CAST(round(longitude, 6) AS DECIMAL(10, 6)) AS longitude
    FROM trusted
    WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL
),
details AS (
    SELECT id, ts, max(location_name) AS location_name, max(latitude) AS latitude, max(longitude) AS longitude,
           max(timezone) AS timezone, max(owner_name) AS owner_name, max(provider) AS provider
    FROM body b WHERE landed_at = (SELECT max(landed_at) FROM body o WHERE o.id = b.id AND o.ts = b.ts) GROUP BY ALL
),
changes AS (
    SELECT * FROM details WINDOW w AS (PARTITION BY id ORDER BY ts)
    QUALIFY row_number() OVER w = 1 OR (lag(location_name) OVER w, lag(latitude) OVER w, lag(longitude) OVER w, lag(timezone) OVER w,
            lag(owner_name) OVER w, lag(provider) OVER w) IS DISTINCT FROM (location_name, latitude, longitude, timezone, owner_name, provider)
)
SELECT id AS location_id, location_name, latitude, longitude, timezone, owner_name, provider, ts AS valid_from,
       lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to
FROM changes"""
SENSOR_CROSS_CHECK = f"""WITH {CURATED_CTES},
hourly AS (
    SELECT location_id, floor(epoch_us(datetime_utc) / 3600000000)::BIGINT AS hour, {_exact_mean('value')} AS mean
    FROM curated WHERE parameter = 'pm25' GROUP BY ALL
),
places AS (SELECT location_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM ({STATION_DIMENSION})
           WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
near AS (
    SELECT a.location_id, b.location_id AS neighbour FROM places a JOIN places b ON a.location_id <> b.location_id
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 25
),
met AS (SELECT h.*, n.neighbour, o.mean AS other FROM hourly h JOIN near n USING (location_id)
        JOIN hourly o ON o.location_id = n.neighbour AND o.hour = h.hour),
compared AS (SELECT location_id, hour, mean, median(other) AS reference FROM met GROUP BY ALL)
SELECT s.location_id, (SELECT count(DISTINCT neighbour) FROM met m WHERE m.location_id = s.location_id) AS neighbours,
       count(c.hour) AS hours, avg(c.mean - c.reference) AS bias,
       CASE WHEN min(c.mean) < max(c.mean) AND min(c.reference) < max(c.reference) THEN corr(c.mean, c.reference) END AS r
FROM (SELECT DISTINCT location_id FROM hourly) s LEFT JOIN compared c USING (location_id) GROUP BY s.location_id"""

# Section, its report, the key of a report row, and its numbers.
_ANSWERS = (
    ("hourly_ranking", HOURLY_RANKING, "hora::VARCHAR", ("pm25_promedio", "pm25_maximo", "pm25_minimo", "muestras")),
    ("corr_temperature_pm25", CORR_TEMPERATURE_PM25, "'all'", ("n", "r")),
    ("exceedance_summary", EXCEEDANCE_SUMMARY, "'all'", ("total_muestras", "superan_oms", "porcentaje_supera")),
    ("day_night_by_parameter", DAY_NIGHT_BY_PARAMETER, "periodo || ' / ' || parameter", ("valor_promedio", "maximo", "minimo", "muestras")),
    ("corr_humidity_um003", CORR_HUMIDITY_UM003, "'all'", ("n", "r")),
)
BUSINESS_QUESTIONS_REPORT = " UNION ALL ".join(
    f"SELECT '{section}' AS section, {key} AS key, '{metric}' AS metric, {metric}::DOUBLE AS value,"
    f" {'strength' if metric == 'r' else 'NULL::VARCHAR'} AS note FROM ({sql})"
    for section, sql, key, metrics in _ANSWERS for metric in metrics)
