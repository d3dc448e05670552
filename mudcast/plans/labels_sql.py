"""DuckDB reference queries for the label jobs, used as expected results in tests."""

from mudcast.plans.datasets_sql import SPLIT_DAYS
from mudcast.plans.features_sql import LABELLED_DAYS
from mudcast.plans.stations_sql import STATION_WEATHER
from mudcast.plans.status_sql import VALID_UPDATES

LABEL_OVERRIDE_AUDIT = f"""
SELECT trail, count(*) AS days, count(*) FILTER (status <> 'closed') AS posted_open,
       count(*) FILTER (status <> 'closed' AND rule = '1d') AS by_1d,
       count(*) FILTER (status <> 'closed' AND rule = '2d') AS by_2d,
       count(*) FILTER (status <> 'closed' AND rule = '3d') AS by_3d,
       count(*) FILTER (target = 1) AS labelled_open,
       (posted_open - labelled_open) / nullif(posted_open, 0) AS override_share
FROM ({LABELLED_DAYS}) GROUP BY trail
"""

CLOSING_DELAY = f"""
SELECT overruled.trail, overruled.day, status, closure.day AS closed_on,
       (closure.day - overruled.day)::INT AS delay_days
FROM (FROM ({LABELLED_DAYS}) WHERE target = 0 AND status <> 'closed') overruled
ASOF LEFT JOIN (SELECT DISTINCT trail, day FROM ({VALID_UPDATES}) WHERE status = 'closed') closure
  ON overruled.trail = closure.trail AND overruled.day < closure.day
"""

OPEN_RATE_BY_RAIN = f"""
SELECT trail, least(floor(round(prcp_3d, 6) * 4) / 4, 2.25) AS rain_from, count(*) AS days,
       avg((status <> 'closed')::INT) AS posted_open_share, avg(target) AS labelled_open_share
FROM ({LABELLED_DAYS}) GROUP BY ALL
"""

LOOKBACK_SCREENING = f"""
WITH split AS MATERIALIZED ({SPLIT_DAYS}),
weather AS (FROM ({STATION_WEATHER}) WHERE station = 'WX0000000' AND day IN (SELECT day FROM split)),
windows AS (
    SELECT own.day, days, -round(coalesce(sum(past.amount), 0), 6) AS prcp,
           round(coalesce(avg(past.tmax), 0), 6) AS tmax
    FROM (SELECT day, unnest(range(1, 8))::INT AS days FROM weather) own
    JOIN weather past ON past.day BETWEEN own.day - days + 1 AND own.day GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (own ORDER BY value) + (count(*) OVER (own ORDER BY value RANGE CURRENT ROW) - 1) / 2 AS place
    FROM (SELECT trail, day, target FROM split WHERE split = 'train')
    JOIN (FROM windows UNPIVOT (value FOR measure IN (prcp, tmax))) USING (day)
    WINDOW own AS (PARTITION BY trail, measure, days))
SELECT *, row_number() OVER (PARTITION BY trail, measure ORDER BY auc DESC, days) = 1 AS best
FROM (SELECT trail, measure, days, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
             (sum(place * target) - positives * (positives + 1) / 2) / (positives * negatives) AS auc
      FROM ranked GROUP BY trail, measure, days HAVING positives * negatives > 0)
"""
