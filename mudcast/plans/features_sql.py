"""DuckDB reference queries for the training and scoring tables, used as expected results in tests."""

from mudcast.plans.stations_sql import (
    BEST_STATION_LATEST,
    CALENDAR_WINDOWS,
    STATION_WEATHER,
    TRAILING_COLUMNS,
)
from mudcast.plans.status_sql import STATUS_PANEL
from mudcast.plans.weather_sql import FETCH_DAY_SUMMARIES, FETCH_FORECASTS, WEATHER_DAYS

# Query template for labelled days. Replace <station> with an expression for the trail's station ID.
_LABELLED_TEMPLATE = f"""
WITH panel AS MATERIALIZED ({STATUS_PANEL}),
weather AS (
    SELECT station, day, {TRAILING_COLUMNS}, coalesce(awnd, 0) AS awnd, coalesce(tmax, 0) AS tmax
    FROM ({STATION_WEATHER}) WHERE day < DATE '2023-03-17' AND day IN (SELECT day FROM panel)
    WINDOW {CALENDAR_WINDOWS})
SELECT *, CASE WHEN round(prcp, 6) >= 0.5 THEN '1d' WHEN round(prcp_2d, 6) >= 1.25 THEN '2d'
               WHEN round(prcp_3d, 6) >= 2.25 THEN '3d' END AS rule,
       (status <> 'closed' AND rule IS NULL)::INT AS target
FROM (SELECT trail, day, status, <station> AS station FROM panel WHERE status IS NOT NULL)
JOIN weather USING (station, day)
"""

LABELLED_DAYS = _LABELLED_TEMPLATE.replace("<station>", "'WX0000000'")

_HOME_STATION = "coalesce((SELECT min(station) FROM trail_locations listed WHERE listed.trail = panel.trail), 'WX0000000')"

TRAINING_TABLE = (
    f"SELECT trail, day, target, prcp, prcp_3d, prcp_5d, tmax_5d FROM ({LABELLED_DAYS})"
)

TRAINING_TABLE_HOME_STATION = f"""
SELECT trail, day, station, target, prcp, prcp_3d, prcp_5d, tmax_5d FROM ({_LABELLED_TEMPLATE.replace("<station>", _HOME_STATION)})
"""

SELECT_STATION_AND_LABEL = f"""
WITH history AS MATERIALIZED (
    FROM ({BEST_STATION_LATEST}) QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY station) = 1),
as_main_station AS (SELECT * REPLACE ('WX0000000' AS station) FROM history)
SELECT trail, day, station_name, station, target, labelled.prcp, prcp_3d, prcp_5d, tmax_5d
FROM ({TRAINING_TABLE.replace("FROM station_days", "FROM as_main_station")}) labelled JOIN history ON obs_date = day
"""

SCORING_DAYS = f"""
SELECT run_date, trail, day, prcp, sum(prcp) OVER (run RANGE INTERVAL 2 DAYS PRECEDING) AS prcp_3d,
       sum(prcp) OVER (run RANGE INTERVAL 4 DAYS PRECEDING) AS prcp_5d,
       avg(tmax) OVER (run RANGE INTERVAL 4 DAYS PRECEDING) AS tmax_5d, awnd, tmax,
       sum(prcp) OVER (run RANGE INTERVAL 1 DAY PRECEDING) AS prcp_2d,
       avg(tmax) OVER (run RANGE INTERVAL 1 DAY PRECEDING) AS tmax_2d,
       avg(tmax) OVER (run RANGE INTERVAL 2 DAYS PRECEDING) AS tmax_3d
FROM (FROM ({WEATHER_DAYS})
      QUALIFY row_number() OVER (PARTITION BY run_date, trail, day ORDER BY kind DESC, reply_id, position) = 1)
WINDOW run AS (PARTITION BY run_date, trail ORDER BY day)
QUALIFY day >= run_date
"""

SCORING_BACKFILL = (
    f"SELECT * EXCLUDE (awnd, tmax, prcp_2d, tmax_2d, tmax_3d) FROM ({SCORING_DAYS})"
)

SCORING_TABLE = f"SELECT * EXCLUDE (run_date) FROM ({SCORING_BACKFILL}) WHERE run_date = DATE '2023-04-30'"

_SELECT_AS_REPLIES = "SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS reply_id, DATE '2023-04-30' AS run_date"

FETCHED_SCORING_TABLE = f"""
WITH forecast_answers AS MATERIALIZED ({_SELECT_AS_REPLIES} FROM ({FETCH_FORECASTS})),
summary_answers AS MATERIALIZED ({_SELECT_AS_REPLIES} FROM ({FETCH_DAY_SUMMARIES}))
{SCORING_TABLE.replace("_replies", "_answers")}
"""
