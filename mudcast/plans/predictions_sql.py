"""DuckDB reference queries for the prediction log jobs, used as expected results in tests."""

from mudcast.plans.status_sql import LEADING_DATE, STATUS_PANEL

BAND = """
CASE WHEN chance IS NULL OR isnan(chance) THEN 'ERROR'
     WHEN chance >= 0.9 THEN 'OPEN - VERY LIKELY' WHEN chance >= 0.75 THEN 'OPEN - LIKELY'
     WHEN chance >= 0.5 THEN 'UNSURE - LEANING OPEN' WHEN chance >= 0.25 THEN 'UNSURE - LEANING CLOSED'
     WHEN chance >= 0.1 THEN 'CLOSED - LIKELY' ELSE 'CLOSED - VERY LIKELY' END
"""

_CLIPPED_CHANCE = "least(greatest(chance, 1e-15), 1 - 1e-15)"
MEAN_LOG_LOSS = f"avg(-ln(CASE WHEN target = 1 THEN {_CLIPPED_CHANCE} ELSE 1 - {_CLIPPED_CHANCE} END))"

CLEAN_LOG_ENTRIES = f"""
SELECT trail, {LEADING_DATE.replace("<text>", "forecast_date")} AS day, run_ts,
       CASE WHEN NOT isnan(chance) THEN chance END AS chance
FROM prediction_log WHERE day IS NOT NULL
"""

QUALIFY_LATEST = "QUALIFY row_number() OVER (PARTITION BY trail, day ORDER BY run_ts DESC, chance DESC NULLS LAST) = 1"

LATEST_PREDICTIONS = (
    f"SELECT *, {BAND} AS band FROM ({CLEAN_LOG_ENTRIES}) {QUALIFY_LATEST}"
)

UPCOMING_PREDICTIONS = f"FROM ({LATEST_PREDICTIONS}) WHERE day >= DATE '2023-04-29'"

_ENTRIES_PER_RUN = f"SELECT trail, day, run_ts, max(chance) AS chance FROM ({CLEAN_LOG_ENTRIES}) GROUP BY ALL"

BLENDED_PREDICTIONS = f"""
SELECT trail, day, max(run_ts) AS run_ts, count(chance)::INT AS runs, 100 * avg(chance) AS percent
FROM (FROM ({_ENTRIES_PER_RUN}) QUALIFY row_number() OVER (PARTITION BY trail, day ORDER BY run_ts DESC) <= 2)
WHERE day >= DATE '2023-04-29' GROUP BY trail, day
"""

BOARD_WIDE = f"""
SELECT trail, (row_number() OVER (ORDER BY trail))::INT AS column_no,
       {", ".join(f"max(100 * chance) FILTER (day = DATE '2023-04-29' + {n}) AS day_{n}" for n in range(8))}
FROM ({UPCOMING_PREDICTIONS}) WHERE day <= DATE '2023-05-06' GROUP BY trail
"""

BEST_TRAILS_PER_DAY = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY chance DESC, trail))::INT AS place, trail, chance, band
FROM ({UPCOMING_PREDICTIONS}) WHERE chance IS NOT NULL QUALIFY place <= 15
"""

PREDICTION_REVISIONS = f"""
SELECT trail, day, count(*) AS runs, first(chance ORDER BY run_ts) AS first_chance,
       last(chance ORDER BY run_ts) AS last_chance, max(step) AS largest_step, count(*) FILTER (moved) AS band_changes
FROM (SELECT *, abs(chance - lag(chance) OVER runs) AS step, band <> lag(band) OVER runs AS moved
      FROM (SELECT *, {BAND} AS band FROM ({_ENTRIES_PER_RUN}) WHERE chance IS NOT NULL)
      WINDOW runs AS (PARTITION BY trail, day ORDER BY run_ts))
GROUP BY trail, day
"""

OUTCOME_PAIRS = f"""
SELECT trail, day, lead_days, chance, (status <> 'closed')::INT AS target
FROM (SELECT *, (day - run_ts::DATE)::INT AS lead_days FROM ({CLEAN_LOG_ENTRIES})
      QUALIFY row_number() OVER (PARTITION BY trail, day, lead_days ORDER BY run_ts DESC, chance DESC NULLS LAST) = 1)
JOIN ({STATUS_PANEL}) USING (trail, day)
WHERE chance IS NOT NULL AND lead_days >= 0 AND status IS NOT NULL
"""

BACKTEST_BY_LEAD = f"""
SELECT trail, lead_days, count(*) AS pairs, {MEAN_LOG_LOSS} AS log_loss,
       avg(((chance >= 0.5) = (target = 1))::INT) AS accuracy
FROM ({OUTCOME_PAIRS}) GROUP BY ALL
"""

BAND_CALIBRATION = f"""
SELECT lead_days, {BAND} AS band, count(*) AS pairs, avg(chance) AS mean_chance, avg(target) AS open_share
FROM ({OUTCOME_PAIRS}) GROUP BY ALL
"""

# Class counts and AUC, computed from the sum of the positives' mid-ranks (Mann-Whitney U).
CLASSES_AND_AUC = """
count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
(sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
"""

POOLED_AUC = f"""
SELECT lead_days, {CLASSES_AND_AUC}
FROM (SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank FROM ({OUTCOME_PAIRS})
      WINDOW ranking AS (PARTITION BY lead_days ORDER BY chance))
GROUP BY lead_days
"""

LOG_BY_TRAIL = f"""
SELECT run_ts::DATE AS run_date, trail, count(*) AS row_count, count(DISTINCT run_ts) AS runs,
       count(*) FILTER (band = 'ERROR') AS errors, coalesce(sum(chance) FILTER (band <> 'ERROR'), 0) AS chance_total
FROM (SELECT *, {BAND} AS band FROM prediction_log) GROUP BY ALL
"""
