"""DuckDB batch queries that define the expected output of the streaming jobs for the tests."""

from mudcast.plans.features_sql import SCORING_BACKFILL
from mudcast.plans.predictions_sql import BAND, LATEST_PREDICTIONS, MEAN_LOG_LOSS
from mudcast.plans.stations_sql import STATION_ROLLING_WEATHER
from mudcast.plans.status_sql import DAILY_STATUS
from mudcast.plans.stored_models_sql import GRADE, SCORED_ROWS
from mudcast.plans.weather_sql import VALIDATED_REPLIES, WEATHER_DAYS

SCORED_RUNS = f"""
SELECT run_date, trail, day, run_date + TIME '06:30:00' AS run_ts, chance, {BAND} AS band
FROM ({SCORED_ROWS.replace("<rows>", SCORING_BACKFILL)})
"""

MERGED_WEATHER = f"""
SELECT trail, day, kind, run_date, tmax, awnd, prcp FROM ({WEATHER_DAYS})
QUALIFY row_number() OVER (PARTITION BY trail, day ORDER BY kind DESC, run_date DESC, reply_id, position) = 1
"""

RAIN_ALERTS = f"""
SELECT station, day, CASE WHEN round(prcp, 6) >= 0.5 THEN '1d' WHEN round(prcp_2d, 6) >= 1.25 THEN '2d'
                          WHEN round(prcp_3d, 6) >= 2.25 THEN '3d' END AS rule, prcp, prcp_2d, prcp_3d
FROM ({STATION_ROLLING_WEATHER}) WHERE rule IS NOT NULL
"""

REPLY_HEALTH = f"""
SELECT kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS replies, count(*) FILTER (failed) AS failures,
       avg(failed::INT) AS failure_share
FROM ({VALIDATED_REPLIES}) GROUP BY ALL
"""

LIVE_LOG_LOSS = f"""
SELECT *, {GRADE} AS grade
FROM (SELECT trail, count(*) AS pairs, {MEAN_LOG_LOSS} AS log_loss
      FROM ({LATEST_PREDICTIONS})
      JOIN (SELECT trail, day, (status <> 'closed')::INT AS target FROM ({DAILY_STATUS})) USING (trail, day)
      WHERE chance IS NOT NULL GROUP BY trail)
"""
