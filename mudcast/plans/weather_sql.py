"""DuckDB SQL reference queries that the tests use as expected results for the weather service jobs."""

_JSON_NUMERIC_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_PAYLOAD_JSON = "CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON"

FORECAST_DAYS = f"""
WITH entries AS (
    SELECT reply_id, trail, run_date, unnest(daily) AS entry, generate_subscripts(daily, 1) - 1 AS position
    FROM (SELECT DISTINCT reply_id, trail, run_date, json_extract({_PAYLOAD_JSON}, '$.daily[*]') AS daily
          FROM forecast_replies)),
usable AS MATERIALIZED (
    FROM entries
    QUALIFY bool_and(coalesce(
        json_type(entry, '$.dt') IN ('UBIGINT', 'BIGINT') AND json_type(entry, '$.temp.max') IN {_JSON_NUMERIC_TYPES}
        AND json_type(entry, '$.wind_speed') IN {_JSON_NUMERIC_TYPES} AND json_type(entry, '$.pop') IN {_JSON_NUMERIC_TYPES}
        AND (json_type(entry, '$.rain') IN {_JSON_NUMERIC_TYPES} OR coalesce(json_type(entry, '$.rain'), 'NULL') = 'NULL'),
        false)) OVER (PARTITION BY reply_id))
SELECT reply_id, position::INT AS position, trail, run_date,
       (to_timestamp((entry ->> '$.dt')::BIGINT) AT TIME ZONE 'America/New_York')::DATE AS day,
       (entry ->> '$.temp.max')::DOUBLE AS tmax, (entry ->> '$.wind_speed')::DOUBLE AS awnd,
       (entry ->> '$.pop')::DOUBLE AS pop, coalesce((entry ->> '$.rain')::DOUBLE, 0) / 25.4 AS prcp_raw,
       CASE WHEN prcp_raw * least(pop, 1) < 0.01 THEN 0 ELSE prcp_raw * least(pop, 1) END AS prcp
FROM usable
"""

OBSERVED_DAYS = f"""
SELECT reply_id, trail, run_date, asked_date AS day, try_cast(body ->> '$.temperature.max' AS DOUBLE) AS tmax,
       try_cast(body ->> '$.wind.max.speed' AS DOUBLE) AS awnd,
       try_cast(body ->> '$.precipitation.total' AS DOUBLE) * 0.0393701 AS prcp
FROM (SELECT DISTINCT *, {_PAYLOAD_JSON} AS body FROM summary_replies)
WHERE json_type(body, '$.temperature.max') IN {_JSON_NUMERIC_TYPES} AND json_type(body, '$.wind.max.speed') IN {_JSON_NUMERIC_TYPES}
  AND json_type(body, '$.precipitation.total') IN {_JSON_NUMERIC_TYPES}
"""

WEATHER_DAYS = f"""
SELECT 'forecast' AS kind, * FROM ({FORECAST_DAYS})
UNION ALL BY NAME SELECT 'observed' AS kind, 0 AS position, * FROM ({OBSERVED_DAYS})
"""

VALIDATED_REPLIES = f"""
SELECT kind, reply_id, trail, run_date, fetched_at, {_PAYLOAD_JSON} AS body, usable IS NULL AS failed
FROM (SELECT 'forecast' AS kind, * FROM forecast_replies
      UNION BY NAME SELECT 'observed' AS kind, * FROM summary_replies)
LEFT JOIN (SELECT DISTINCT kind, reply_id, true AS usable FROM ({WEATHER_DAYS})) USING (kind, reply_id)
"""

REPLY_ERRORS = f"""
SELECT kind, run_date,
       CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN body ->> '$.message' ELSE 'Unknown error' END AS message,
       count(*) AS replies, count(DISTINCT trail) AS trails, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM ({VALIDATED_REPLIES}) WHERE failed GROUP BY ALL
"""

_TRAIL_COORDINATES = "SELECT DISTINCT trail, latitude, longitude FROM trail_locations WHERE latitude + longitude IS NOT NULL"
_REPLY_COLUMNS = """
payload IS NOT NULL AS answered, payload, CASE WHEN payload IS NULL THEN 'The source gave no answer.' END AS error
"""

FETCH_FORECASTS = f"""
SELECT trail, latitude, longitude, {_REPLY_COLUMNS}
FROM ({_TRAIL_COORDINATES}) LEFT JOIN (
    SELECT latitude, longitude, first(payload ORDER BY reply_id) AS payload
    FROM forecast_replies WHERE run_date = DATE '2023-04-30' GROUP BY ALL) USING (latitude, longitude)
"""

FETCH_DAY_SUMMARIES = f"""
SELECT trail, latitude, longitude, asked_date, {_REPLY_COLUMNS}
FROM (SELECT *, DATE '2023-04-30' - unnest(range(1, 8))::INT AS asked_date FROM ({_TRAIL_COORDINATES})) LEFT JOIN (
    SELECT latitude, longitude, asked_date, first(payload ORDER BY reply_id) AS payload
    FROM summary_replies WHERE run_date = DATE '2023-04-30' GROUP BY ALL) USING (latitude, longitude, asked_date)
"""

SCORING_INPUT_CHECK = f"""
WITH due AS (
    SELECT *, CASE WHEN day < DATE '2023-04-30' THEN 'observed' ELSE 'forecast' END AS kind
    FROM (SELECT trail, DATE '2023-04-23' + unnest(range(15))::INT AS day
          FROM (SELECT DISTINCT trail FROM trail_locations))),
present AS (SELECT DISTINCT trail, day, kind, true AS found FROM ({WEATHER_DAYS}) WHERE run_date = DATE '2023-04-30')
SELECT trail, (count(found) FILTER (kind = 'observed'))::INT AS observed,
       (count(found) FILTER (kind = 'forecast'))::INT AS forecast,
       min(day) FILTER (found IS NULL) AS first_missing, count(found) = 15 AS complete
FROM due LEFT JOIN present USING (trail, day, kind) GROUP BY trail
"""

LATEST_OBSERVATIONS = f"""
FROM ({OBSERVED_DAYS}) QUALIFY row_number() OVER (PARTITION BY trail, day ORDER BY run_date DESC, reply_id) = 1
"""

FORECAST_ERROR_BY_LEAD = f"""
SELECT (day - f.run_date)::INT AS lead_days, count(*) AS pairs, avg(abs(f.tmax - o.tmax)) AS tmax_error,
       avg(abs(f.prcp - o.prcp)) AS prcp_error, avg(abs(f.prcp_raw - o.prcp)) AS prcp_raw_error
FROM (FROM ({FORECAST_DAYS})
      QUALIFY row_number() OVER (PARTITION BY run_date, trail, day ORDER BY reply_id, position) = 1) f
JOIN ({LATEST_OBSERVATIONS}) o USING (trail, day)
WHERE day >= f.run_date GROUP BY lead_days
"""

STATION_SERVICE_BIAS = f"""
SELECT trail, count(*) AS pairs, avg(o.prcp - (s.prcp + snow)) AS prcp_bias,
       avg(abs(o.prcp - (s.prcp + snow))) AS prcp_error, avg(o.tmax - s.tmax) AS tmax_bias
FROM ({LATEST_OBSERVATIONS}) o
JOIN (SELECT DISTINCT * FROM station_days WHERE station = 'WX0000000' AND prcp + snow + tmax IS NOT NULL) s
  ON obs_date = day
GROUP BY trail
"""

RETRY_FAILED_REQUESTS = f"""
WITH requests AS (
    SELECT 'forecast' AS kind, *, DATE '2023-04-30' AS asked_date FROM ({_TRAIL_COORDINATES})
    UNION ALL SELECT 'observed', *, DATE '2023-04-30' - unnest(range(1, 8))::INT FROM ({_TRAIL_COORDINATES})),
archive AS (
    SELECT *, row_number() OVER (PARTITION BY kind, latitude, longitude, asked_date ORDER BY reply_id) AS attempt
    FROM (SELECT 'forecast' AS kind, run_date AS asked_date, * FROM forecast_replies
          UNION BY NAME SELECT 'observed' AS kind, * FROM summary_replies)
    WHERE run_date = DATE '2023-04-30'),
answers AS (
    SELECT kind, latitude, longitude, asked_date, min(attempt) AS attempt, arg_min(payload, attempt) AS payload
    FROM archive JOIN (SELECT DISTINCT kind, reply_id FROM ({WEATHER_DAYS})) USING (kind, reply_id)
    WHERE attempt <= 3 GROUP BY ALL)
SELECT kind, trail, latitude, longitude, asked_date, coalesce(attempt, 3)::INT AS attempts,
       attempt IS NOT NULL AS usable, payload
FROM requests LEFT JOIN answers USING (kind, latitude, longitude, asked_date)
"""
