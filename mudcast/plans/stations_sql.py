"""DuckDB reference queries for the station jobs, used as expected results in tests."""

from mudcast.schemas import MEASURES

_MEASURE_COLUMNS = ", ".join(
    f"fields[list_position(header, '{name.upper()}')] AS {name}" for name in MEASURES
)

ACCEPTED_LINES = rf"""
WITH lines AS (
    SELECT file_id, received_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS parts FROM station_files)),
split AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)] AS fields
    FROM lines WHERE line <> ''),
named AS (
    SELECT file_id, received_at, line_no, fields[list_position(header, 'STATION')] AS station,
           fields[list_position(header, 'NAME')] AS station_name, fields[list_position(header, 'DATE')] AS day,
           {_MEASURE_COLUMNS}
    FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(header))
SELECT file_id, received_at, line_no, station, station_name, try_cast(day AS DATE) AS obs_date,
       {", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in MEASURES)}
FROM named
WHERE station IS NOT NULL AND regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') AND obs_date >= DATE '0001-01-01'
  AND NOT list_contains([regexp_full_match(coalesce(number, '0'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                         FOR number IN [{", ".join(f"named.{name}" for name in MEASURES)}]], false)
"""

STATION_CSV_INGEST = f"SELECT * EXCLUDE (received_at, line_no) FROM ({ACCEPTED_LINES})"

STATION_UPSERT = f"""
SELECT station, obs_date, station_name, {", ".join(MEASURES)}, file_id
FROM (FROM ({ACCEPTED_LINES}) UNION ALL BY NAME FROM station_days)
QUALIFY row_number() OVER (
    PARTITION BY station, obs_date ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""

DATE_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day) AS distinct_days, last_day - first_day + 1 - distinct_days AS missing_days,
           count(*) AS row_count
    FROM (SELECT {column}::DATE AS day FROM {table})
    """
    for table, columns in {
        "station_days": ["obs_date"],
        "station_files": ["received_at"],
        "forecast_replies": ["run_date", "fetched_at"],
        "summary_replies": ["run_date", "asked_date", "fetched_at"],
        "prediction_log": ["run_ts"],
    }.items()
    for column in columns
)

WEATHER_NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count(*) AS row_count, count(*) - count({name}) AS missing,
           count(*) FILTER (station = 'WX0000000') AS main_row_count,
           count(*) FILTER (station = 'WX0000000' AND {name} IS NULL) AS main_missing
    FROM station_days
    """ for name in MEASURES)

STATION_NULL_PROFILE = f"""
SELECT station_name, count(DISTINCT station) AS stations, count(*) AS row_count,
       min(obs_date) AS first_day, max(obs_date) AS last_day,
       {", ".join(f"count(*) - count({name}) AS missing_{name}" for name in MEASURES)},
       {" + ".join(f"missing_{name}" for name in MEASURES)} AS missing_total
FROM station_days GROUP BY station_name
"""

BEST_STATION_LATEST = f"""
SELECT DISTINCT station, obs_date, station_name, {", ".join(MEASURES)}
FROM station_days
WHERE station_name = (
    SELECT station_name FROM station_days WHERE obs_date = (SELECT max(obs_date) FROM station_days)
    GROUP BY station_name
    ORDER BY 4 * count(*) - count(awnd) - count(prcp) - count(snow) - count(tmax), station_name LIMIT 1)
"""

BEST_STATION_OVERALL = """
SELECT station_name, count(*) - count(awnd) AS missing_awnd, count(*) AS row_count
FROM station_days GROUP BY station_name ORDER BY missing_awnd, station_name LIMIT 1
"""

STATION_GAPS = """
SELECT station, obs_date + 1 AS first_day, next_date - 1 AS last_day, (next_date - obs_date - 1)::INT AS days
FROM (SELECT *, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS next_date FROM station_days)
WHERE days > 0
"""

STATION_WEATHER = "SELECT DISTINCT station, obs_date AS day, awnd, tmax, prcp + snow AS amount FROM station_days"

TRAILING_COLUMNS = """
coalesce(amount, 0) AS prcp, coalesce(sum(amount) OVER last_2, 0) AS prcp_2d,
coalesce(sum(amount) OVER last_3, 0) AS prcp_3d, coalesce(sum(amount) OVER last_5, 0) AS prcp_5d,
coalesce(avg(tmax) OVER last_2, 0) AS tmax_2d, coalesce(avg(tmax) OVER last_3, 0) AS tmax_3d,
coalesce(avg(tmax) OVER last_5, 0) AS tmax_5d
"""

CALENDAR_WINDOWS = ", ".join(
    f"last_{n} AS (PARTITION BY station ORDER BY day RANGE INTERVAL {n - 1} DAYS PRECEDING)"
    for n in (2, 3, 5)
)

STATION_ROLLING_WEATHER = f"SELECT station, day, {TRAILING_COLUMNS} FROM ({STATION_WEATHER}) WINDOW {CALENDAR_WINDOWS}"

STATION_ROLLING_BY_ROWS = f"""
SELECT station, day, {TRAILING_COLUMNS}, (day - min(day) OVER last_5 + 1)::INT AS span_days
FROM ({STATION_WEATHER})
WINDOW {", ".join(f"last_{n} AS (PARTITION BY station ORDER BY day ROWS {n - 1} PRECEDING)" for n in (2, 3, 5))}
"""

_UNPIVOTED_MEASURES = " UNION ALL ".join(
    f"SELECT station, obs_date, reported, '{name}' AS measure, {name} AS value FROM days"
    for name in MEASURES
)

STATION_GAP_FILL = f"""
WITH days AS (
    FROM (SELECT station, min(obs_date) + unnest(range(max(obs_date) - min(obs_date) + 1))::INT AS obs_date
          FROM station_days GROUP BY station)
    LEFT JOIN (SELECT DISTINCT *, true AS reported FROM station_days) USING (station, obs_date)),
levels AS (SELECT *, avg(value) OVER (PARTITION BY measure, obs_date) AS level FROM ({_UNPIVOTED_MEASURES})),
habits AS (
    SELECT *, avg(value) OVER own AS a, avg(level) FILTER (value IS NOT NULL) OVER own AS b
    FROM levels WINDOW own AS (PARTITION BY measure, station)),
filled AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN value WHEN a IS NULL THEN level WHEN measure LIKE 't%' THEN level + a - b
                   WHEN b > 0 THEN level * a / b ELSE level END AS result
    FROM habits)
SELECT station, obs_date, count(reported) > 0 AS reported,
       {", ".join(f"max(result) FILTER (measure = '{name}') AS {name}" for name in MEASURES)},
       (count(result) - count(value))::INT AS estimated
FROM filled GROUP BY station, obs_date
"""
