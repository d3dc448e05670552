"""DuckDB reference queries that give the expected results of the daily pipeline stages in tests."""

from mudcast.plans.datasets_sql import SCORING_DAYS_WITH_COMPONENTS
from mudcast.plans.features_sql import (
    FETCHED_SCORING_TABLE,
    SCORING_TABLE,
    TRAINING_TABLE,
)
from mudcast.plans.predictions_sql import (
    BAND,
    UPCOMING_PREDICTIONS,
    QUALIFY_LATEST,
    CLEAN_LOG_ENTRIES,
)
from mudcast.plans.stored_models_sql import SCORE_FORECASTS

PREPARE_DATA = f"""
SELECT 'training' AS dataset, * FROM ({TRAINING_TABLE})
UNION ALL BY NAME SELECT 'scoring' AS dataset, * FROM ({SCORING_TABLE})
"""

PREPARE_FROM_CSV = PREPARE_DATA.replace(SCORING_TABLE, FETCHED_SCORING_TABLE)

PREDICT_AND_LOG = f"""
SELECT trail, day, 100 * chance AS percent, {BAND} AS band, run_ts, strftime(day, '%A, %m-%d') AS day_label
FROM (FROM ({CLEAN_LOG_ENTRIES})
      UNION ALL SELECT trail, day, TIMESTAMP '2023-04-30 06:30:00', chance FROM ({SCORE_FORECASTS}))
WHERE day >= DATE '2023-04-30' {QUALIFY_LATEST}
"""

_CELL_COLUMNS = """
trail, day, (floor(percent / 10) * 10)::INT AS floored,
CASE WHEN floored < 10 THEN 'darkred' WHEN floored < 25 THEN 'lightcoral' WHEN floored < 75 THEN 'lightyellow'
     WHEN floored < 90 THEN 'lightgreen' ELSE 'darkgreen' END AS colour,
floored || '%' AS label, CASE WHEN floored BETWEEN 11 AND 89 THEN 'black' ELSE 'white' END AS text_colour
"""
_DISPLAY_FILTER = "percent IS NOT NULL AND trail <> 'Brindlewick Flats'"

PUBLISH_HEAT_CELLS = f"""
SELECT {_CELL_COLUMNS}, (dense_rank() OVER (ORDER BY day))::INT AS row_no,
       (dense_rank() OVER (ORDER BY trail))::INT AS column_no
FROM (SELECT *, 100 * chance AS percent FROM ({UPCOMING_PREDICTIONS})) WHERE {_DISPLAY_FILTER}
"""

DAILY_RUN = (
    f"SELECT {_CELL_COLUMNS}, run_ts FROM ({PREDICT_AND_LOG}) WHERE {_DISPLAY_FILTER}"
)

REGIONAL_BOARDS = f"""
WITH cells AS MATERIALIZED (
    SELECT coalesce(station, 'WX0000000') AS station, trail, day, percent
    FROM ({PREDICT_AND_LOG}) LEFT JOIN (SELECT trail, min(station) AS station FROM trail_locations GROUP BY trail)
    USING (trail))
SELECT station, trail, day, (dense_rank() OVER (PARTITION BY station ORDER BY day))::INT AS row_no,
       (dense_rank() OVER (PARTITION BY station ORDER BY trail))::INT AS column_no, percent
FROM (SELECT DISTINCT station, trail FROM cells) JOIN (SELECT DISTINCT station, day FROM cells) USING (station)
LEFT JOIN cells USING (station, trail, day)
"""

PREDICTION_HISTORY = f"""
SELECT nullif(forecast_date, '') AS forecast_date, trail, nullif(chance, 'NaN') AS chance, {BAND} AS band,
       date_trunc('second', run_ts) AS run_ts, run_ts::DATE AS run_date
FROM (FROM prediction_log
      UNION ALL SELECT trail, day::VARCHAR, chance, TIMESTAMP '2023-04-30 06:30:00' FROM ({SCORE_FORECASTS}))
"""

_AVAILABLE_FEATURES = "awnd prcp tmax pc1_1d pc1_5d prcp_2d prcp_3d prcp_5d tmax_2d tmax_3d tmax_5d".split()

MODEL_DRIVEN_RUN = f"""
WITH RECURSIVE models AS MATERIALIZED (FROM trail_models WHERE list_has_all({_AVAILABLE_FEATURES}, features)),
splits AS MATERIALIZED (SELECT trail, features, unnest(nodes, recursive := true) FROM models),
days AS MATERIALIZED (FROM ({SCORING_DAYS_WITH_COMPONENTS}) WHERE run_date = DATE '2023-04-30'),
walk AS (
    SELECT trail, day, [{", ".join(_AVAILABLE_FEATURES)}] AS inputs, tree, node FROM days JOIN splits USING (trail)
    WHERE node = 0
    UNION ALL
    SELECT trail, day, inputs, tree,
           if(inputs[list_position({_AVAILABLE_FEATURES}, features[feature + 1])] < threshold, yes_node, no_node)
    FROM walk JOIN splits USING (trail, tree, node) WHERE leaf IS NULL)
SELECT trail, day, TIMESTAMP '2023-04-30 06:30:00' AS run_ts, if('pc1_1d' IN features, pc1_1d, NULL) AS pc1_1d,
       if('pc1_5d' IN features, pc1_5d, NULL) AS pc1_5d, 1 / (1 + exp(-base_margin - leaves)) AS chance, {BAND} AS band
FROM (SELECT trail, day, sum(leaf) AS leaves FROM walk JOIN splits USING (trail, tree, node) GROUP BY ALL)
JOIN days USING (trail, day) JOIN models USING (trail)
"""
