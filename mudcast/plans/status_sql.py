"""DuckDB reference queries for the status jobs, used as expected results in tests."""

# SQL template that parses the date prefix of a string column. Replace <text> with the column name.
LEADING_DATE = """
CASE WHEN regexp_matches(<text>, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND <text> NOT LIKE '0000%'
     THEN try_cast(left(<text>, 10) AS DATE) END
"""

STATUS_INGEST = f"""
SELECT update_id, trail, day, status, CASE WHEN verdict = 'valid' THEN (status <> 'closed')::INT END AS label, verdict
FROM (
    SELECT *, {LEADING_DATE.replace("<text>", "posted")} AS day,
           CASE WHEN trail IS NULL THEN 'no_trail'
                WHEN day IS NULL THEN 'bad_date'
                WHEN status IS NULL THEN 'no_status'
                WHEN status NOT IN ('open', 'caution', 'freeze', 'closed') THEN 'unknown_status'
                ELSE 'valid' END AS verdict
    FROM status_updates)
"""

VALID_UPDATES = f"""
SELECT checked.*, posted FROM ({STATUS_INGEST}) checked JOIN status_updates USING (update_id) WHERE verdict = 'valid'
"""

DAILY_STATUS = f"""
SELECT trail, day, last(status ORDER BY posted, update_id) AS status,
       last(update_id ORDER BY posted, update_id) AS update_id, count(*) AS updates
FROM ({VALID_UPDATES}) GROUP BY trail, day
"""

STATUS_PANEL = f"""
WITH daily AS MATERIALIZED ({DAILY_STATUS}),
days AS (SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) AS days FROM daily),
grid AS (SELECT trail, unnest((FROM days))::DATE AS day FROM (SELECT DISTINCT trail FROM daily))
SELECT grid.trail, grid.day, status, daily.day AS status_day
FROM grid ASOF LEFT JOIN daily ON grid.trail = daily.trail AND grid.day >= daily.day
"""

LAST_UPDATE_PER_DAY = f"""
SELECT trail, day, max(posted) AS posted,
       last(status ORDER BY posted, update_id) FILTER (status IS NOT NULL) AS status,
       last(note ORDER BY posted, update_id) FILTER (note IS NOT NULL) AS note, count(*) AS updates
FROM (SELECT *, {LEADING_DATE.replace("<text>", "posted")} AS day FROM status_updates)
WHERE trail IS NOT NULL AND day IS NOT NULL GROUP BY trail, day
"""

SAME_DAY_FLIPS = f"""
SELECT trail, day, first(status ORDER BY posted, update_id) AS first_status,
       last(status ORDER BY posted, update_id) AS last_status, count(*) AS updates,
       count(*) FILTER (status <> previous) AS changes,
       (first_status = 'closed') <> (last_status = 'closed') AS label_differs
FROM (SELECT *, lag(status) OVER (PARTITION BY trail, day ORDER BY posted, update_id) AS previous
      FROM ({VALID_UPDATES}))
GROUP BY trail, day HAVING count(DISTINCT status) > 1
"""

CLOSURE_SPELLS = f"""
WITH panel AS MATERIALIZED ({STATUS_PANEL}),
spells AS (
    SELECT trail, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY trail ORDER BY day))::INT AS island
          FROM panel WHERE status = 'closed')
    GROUP BY trail, island),
rain AS (SELECT DISTINCT obs_date, prcp + snow AS amount FROM station_days WHERE station = 'WX0000000')
SELECT spells.*, status AS reopened_as,
       (SELECT coalesce(sum(amount), 0) FROM rain WHERE obs_date BETWEEN first_day - 2 AND first_day) AS prcp_3d
FROM spells LEFT JOIN panel ON panel.trail = spells.trail AND panel.day = last_day + 1
"""

EXACT_CLOSED_TRAILS = f"""
WITH valid AS MATERIALIZED ({VALID_UPDATES}),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM valid)
SELECT days.day, count(trail) AS closed_updates, count(DISTINCT trail) AS closed_trails
FROM days LEFT JOIN (FROM valid WHERE status = 'closed') closures ON closures.day BETWEEN days.day - 4 AND days.day
GROUP BY days.day
"""
