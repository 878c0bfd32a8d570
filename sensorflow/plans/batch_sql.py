"""Equivalent SQL for the batch jobs, in DuckDB's dialect, over a ``readings`` view.

Each constant states, in plain SQL, what the job of the same name in ``batch`` returns.
The tests run them in DuckDB and compare with the Spark jobs. Statements are built on a
shared clean-table query; approximate jobs (sketch-based percentiles and distinct counts)
have no entry because their results are not fixed.
"""

from __future__ import annotations

# Observation time text -> timestamp: 'yyyy MMM dd hh:mm:ss a' with a two-digit day and an
# hour from 01 to 12, month and AM/PM in any case.
_TIME = (
    "CASE WHEN regexp_full_match(FechaObservacion, "
    "'[0-9]{4} [A-Za-z]{3} [0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]') "
    "THEN try_strptime(FechaObservacion, '%Y %b %d %I:%M:%S %p') END"
)
# Value text -> double: every comma removed, outer blanks ignored.
_VALUE = "TRY_CAST(trim(replace(ValorObservado, ',', '')) AS DOUBLE)"


def _coord(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


PARSED_READINGS_SQL = f"""
SELECT CodigoEstacion, CodigoSensor, {_TIME} AS FechaObservacion, {_VALUE} AS ValorObservado,
       NombreEstacion, Departamento, Municipio, ZonaHidrografica,
       {_coord('Latitud')} AS Latitud, {_coord('Longitud')} AS Longitud,
       DescripcionSensor, UnidadMedida, Entidad
FROM readings
"""

CLEAN_OBSERVATIONS_SQL = f"""
WITH parsed AS ({PARSED_READINGS_SQL}),
valid AS (
  SELECT DISTINCT * FROM parsed
  WHERE ValorObservado IS NOT NULL AND NOT isnan(ValorObservado) AND FechaObservacion IS NOT NULL
)
SELECT *, CAST(year(FechaObservacion) AS INTEGER) AS year, CAST(month(FechaObservacion) AS INTEGER) AS month,
       CAST(day(FechaObservacion) AS INTEGER) AS day, CAST(hour(FechaObservacion) AS INTEGER) AS hour
FROM valid
"""


def _on_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_OBSERVATIONS_SQL})\n{body}"


PARSE_VALUES_SQL = f"SELECT ValorObservado, {_VALUE} AS value FROM readings"

PARSE_TIMES_SQL = f"SELECT FechaObservacion, {_TIME} AS time FROM readings"

CALENDAR_PARTS_SQL = f"""
SELECT time, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour
FROM (SELECT {_TIME} AS time FROM readings) WHERE time IS NOT NULL
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM readings
WHERE {_VALUE} IS NOT NULL AND NOT isnan({_VALUE}) AND ({_TIME}) IS NOT NULL
"""

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM readings"

CAST_COORDINATES_SQL = f"SELECT Latitud, Longitud, {_coord('Latitud')} AS lat, {_coord('Longitud')} AS lon FROM readings"

PRECIPITATION_FILTER_SQL = "SELECT * FROM readings WHERE contains(DescripcionSensor, 'PRECIPITACI')"

LENIENT_VALUES_SQL = f"""
SELECT ValorObservado, {_VALUE} AS value,
       CASE WHEN {_VALUE} IS NULL AND ValorObservado IS NOT NULL AND trim(ValorObservado) <> ''
            THEN replace(ValorObservado, ',', '') END AS value_text
FROM readings
"""

_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_READING_COLUMNS = (
    "CodigoEstacion", "CodigoSensor", "FechaObservacion", "ValorObservado", "NombreEstacion", "Departamento",
    "Municipio", "ZonaHidrografica", "Latitud", "Longitud", "DescripcionSensor", "UnidadMedida", "Entidad",
)
NULLIFY_MISSING_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _READING_COLUMNS
) + " FROM readings"

CLEAN_PREVIEW_SQL = _on_clean("""
SELECT FechaObservacion, ValorObservado, DescripcionSensor, Departamento, Municipio FROM clean
ORDER BY FechaObservacion NULLS FIRST, ValorObservado NULLS FIRST, DescripcionSensor NULLS FIRST,
         Departamento NULLS FIRST, Municipio NULLS FIRST
LIMIT 10
""")

_STDDEV = "CASE WHEN count(ValorObservado) < 2 THEN NULL ELSE stddev_samp(ValorObservado) END"

DAILY_SENSOR_STATS_SQL = _on_clean(f"""
SELECT year, month, day, DescripcionSensor, avg(ValorObservado) AS mean, min(ValorObservado) AS min,
       max(ValorObservado) AS max, {_STDDEV} AS stddev, count(*) AS readings
FROM clean GROUP BY ALL
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, DescripcionSensor NULLS FIRST
""")

MONTHLY_DEPARTMENT_STATS_SQL = _on_clean("""
SELECT year, month, Departamento, avg(ValorObservado) AS mean, min(ValorObservado) AS min,
       max(ValorObservado) AS max, count(*) AS readings
FROM clean GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST, Departamento NULLS FIRST
""")

MONTHLY_DEPARTMENT_SENSOR_STATS_SQL = _on_clean("""
SELECT year, month, Departamento, DescripcionSensor, avg(ValorObservado) AS mean, min(ValorObservado) AS min,
       max(ValorObservado) AS max, count(*) AS readings
FROM clean GROUP BY ALL
ORDER BY year NULLS FIRST, month NULLS FIRST, Departamento NULLS FIRST, DescripcionSensor NULLS FIRST
""")

HOURLY_SENSOR_STATS_SQL = _on_clean("""
SELECT year, month, day, hour, DescripcionSensor, avg(ValorObservado) AS mean, min(ValorObservado) AS min,
       max(ValorObservado) AS max, count(*) AS readings
FROM clean GROUP BY ALL
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST, DescripcionSensor NULLS FIRST
""")

PRECIPITATION_RANKING_SQL = _on_clean("""
SELECT Departamento, avg(ValorObservado) AS mean FROM clean
WHERE contains(DescripcionSensor, 'PRECIPITACI')
GROUP BY ALL ORDER BY mean DESC NULLS LAST, Departamento NULLS FIRST
""")

MONTHLY_PRECIPITATION_RANKING_SQL = _on_clean("""
SELECT year, month, Departamento, avg(ValorObservado) AS mean, count(*) AS readings,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY avg(ValorObservado) DESC NULLS LAST) AS INTEGER) AS rank
FROM clean WHERE contains(DescripcionSensor, 'PRECIPITACI') GROUP BY year, month, Departamento
""")

DAILY_STATION_PRECIPITATION_TOTALS_SQL = _on_clean("""
SELECT CodigoEstacion, year, month, day, sum(ValorObservado) AS total, count(*) AS readings
FROM clean WHERE contains(DescripcionSensor, 'PRECIPITACI') GROUP BY ALL
""")

TOP_SENSORS_SQL = _on_clean("""
SELECT DescripcionSensor, count(*) AS readings FROM clean GROUP BY ALL
ORDER BY readings DESC, DescripcionSensor NULLS FIRST LIMIT 10
""")

SENSOR_UNIT_DISTRIBUTION_SQL = _on_clean("""
SELECT DescripcionSensor, UnidadMedida, count(*) AS readings FROM clean GROUP BY ALL
ORDER BY readings DESC, DescripcionSensor NULLS FIRST, UnidadMedida NULLS FIRST LIMIT 10
""")

STATION_DAILY_COVERAGE_SQL = _on_clean("""
SELECT CodigoEstacion, DescripcionSensor, year, month, day, CAST(count(DISTINCT hour) AS INTEGER) AS hours,
       count(*) AS readings
FROM clean GROUP BY ALL
""")

CLEANING_SUMMARY_SQL = _on_clean("""
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS removed_rows,
       CASE WHEN r.n = 0 THEN NULL ELSE (r.n - c.n) * 100.0 / r.n END AS removed_pct
FROM (SELECT count(*) AS n FROM readings) r, (SELECT count(*) AS n FROM clean) c
""")

EXACT_PERCENTILE_THRESHOLDS_SQL = _on_clean("""
, ranked AS (
  SELECT DescripcionSensor, ValorObservado,
         row_number() OVER (PARTITION BY DescripcionSensor ORDER BY ValorObservado) AS pos,
         count(*) OVER (PARTITION BY DescripcionSensor) AS n
  FROM clean
)
SELECT DescripcionSensor,
       max(ValorObservado) FILTER (WHERE pos = CAST(ceil(0.01 * n) AS BIGINT)) AS low,
       max(ValorObservado) FILTER (WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) AS high,
       max(n) AS readings
FROM ranked GROUP BY ALL
""").replace("FROM valid\n)\n,", "FROM valid\n),", 1)

_REASON = f"""CASE WHEN {_VALUE} IS NULL OR isnan({_VALUE}) THEN 'no_value'
     WHEN ({_TIME}) IS NULL THEN 'bad_time' END"""

REJECTED_ROWS_SQL = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM readings) WHERE reason IS NOT NULL"

REJECTION_REASONS_SQL = _on_clean(f"""
, reasons AS (
  SELECT reason, count(*) AS rows FROM (SELECT {_REASON} AS reason FROM readings) WHERE reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'kept', (SELECT count(*) FROM clean)
  UNION ALL SELECT 'repeat',
    (SELECT count(*) FROM readings WHERE ({_REASON}) IS NULL) - (SELECT count(*) FROM clean)
)
SELECT reason, CAST(rows AS BIGINT) AS rows, rows * 100.0 / (SELECT count(*) FROM readings) AS pct
FROM reasons WHERE rows > 0
""").replace("FROM valid\n)\n,", "FROM valid\n),", 1)

STATION_QUALITY_SQL = _on_clean(f"""
, raw AS (
  SELECT CodigoEstacion, count(*) AS raw_rows,
         count(*) FILTER (WHERE reason = 'no_value') AS no_value,
         count(*) FILTER (WHERE reason = 'bad_time') AS bad_time
  FROM (SELECT CodigoEstacion, {_REASON} AS reason FROM readings) GROUP BY ALL
), kept AS (SELECT CodigoEstacion, count(*) AS clean_rows FROM clean GROUP BY ALL)
SELECT raw.CodigoEstacion, raw_rows, no_value, bad_time, coalesce(clean_rows, 0) AS clean_rows,
       (raw_rows - coalesce(clean_rows, 0)) * 100.0 / raw_rows AS removed_pct
FROM raw LEFT JOIN kept ON raw.CodigoEstacion IS NOT DISTINCT FROM kept.CodigoEstacion
""").replace("FROM valid\n)\n,", "FROM valid\n),", 1)

CONFLICTING_READINGS_SQL = _on_clean("""
SELECT CodigoEstacion, CodigoSensor, FechaObservacion, count(DISTINCT ValorObservado) AS distinct_values,
       min(ValorObservado) AS min_value, max(ValorObservado) AS max_value
FROM clean GROUP BY ALL HAVING count(DISTINCT ValorObservado) > 1
""")

STATION_ATTRIBUTE_DRIFT_SQL = """
SELECT CodigoEstacion, count(DISTINCT NombreEstacion) AS names, count(DISTINCT Departamento) AS departments,
       count(DISTINCT Municipio) AS municipalities,
       count(DISTINCT CASE WHEN Latitud IS NOT NULL AND Longitud IS NOT NULL THEN [Latitud, Longitud] END) AS coordinate_pairs
FROM readings WHERE CodigoEstacion IS NOT NULL GROUP BY ALL
HAVING greatest(names, departments, municipalities, coordinate_pairs) > 1
"""

COORDINATE_ISSUES_SQL = f"""
SELECT CodigoEstacion, Latitud, Longitud, count(*) AS rows FROM readings
WHERE coalesce(Latitud IS NOT NULL AND ({_coord('Latitud')} IS NULL OR abs({_coord('Latitud')}) > 90), false)
   OR coalesce(Longitud IS NOT NULL AND ({_coord('Longitud')} IS NULL OR abs({_coord('Longitud')}) > 180), false)
GROUP BY ALL
"""

DAILY_DEPARTMENT_PRECIPITATION_SQL = _on_clean("""
, per_station AS (
  SELECT Departamento, CodigoEstacion, year, month, day, sum(ValorObservado) AS station_total
  FROM clean WHERE contains(DescripcionSensor, 'PRECIPITACI') AND ValorObservado <> -9999 GROUP BY ALL
)
SELECT Departamento, year, month, day, count(*) AS stations, sum(station_total) AS total,
       avg(station_total) AS mean_station_total
FROM per_station GROUP BY ALL
""").replace("FROM valid\n)\n,", "FROM valid\n),", 1)

SENSOR_UNIT_CONFLICTS_SQL = _on_clean("""
SELECT * FROM (
  SELECT DescripcionSensor, UnidadMedida, count(*) AS readings, count(*) OVER (PARTITION BY DescripcionSensor) AS units
  FROM clean GROUP BY DescripcionSensor, UnidadMedida)
WHERE units > 1
""")

STATION_OUTAGES_SQL = _on_clean("""
SELECT CodigoEstacion, last_reading, next_reading, hours FROM (
  SELECT *, (epoch_us(coalesce(next_reading, (SELECT max(FechaObservacion) FROM clean))) - epoch_us(last_reading)) / 3.6e9 AS hours
  FROM (
    SELECT CodigoEstacion, FechaObservacion AS last_reading,
      lead(FechaObservacion) OVER (PARTITION BY CodigoEstacion ORDER BY FechaObservacion) AS next_reading
    FROM (SELECT DISTINCT CodigoEstacion, FechaObservacion FROM clean WHERE CodigoEstacion IS NOT NULL)))
WHERE hours > 24
""")
