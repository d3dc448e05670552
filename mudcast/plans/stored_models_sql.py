"""DuckDB reference queries that the tests use to verify the results of the stored-model jobs."""

from mudcast.plans.datasets_sql import SPLIT_DAYS
from mudcast.plans.features_sql import SCORING_BACKFILL, SCORING_TABLE
from mudcast.plans.predictions_sql import BAND, CLASSES_AND_AUC, MEAN_LOG_LOSS
from mudcast.plans.status_sql import STATUS_PANEL

_FEATURES = "['prcp', 'prcp_3d', 'prcp_5d', 'tmax_5d']"
_IS_USABLE = f"list_has_all({_FEATURES}, features)"

MODEL_NODES = f"""
SELECT * EXCLUDE (features), features[feature + 1] AS tested, list_position({_FEATURES}, tested) AS slot,
       {_IS_USABLE} AS usable
FROM (SELECT trail, features, unnest(nodes, recursive := true) FROM trail_models)
"""

# Traverses every tree for the rows substituted for <rows>, once per feature subset in <known> (a list of
# bit masks). A split on a feature outside the subset follows both branches, weighted by cover.
_TREE_TRAVERSAL = f"""
WITH RECURSIVE nodes AS MATERIALIZED (FROM ({MODEL_NODES}) WHERE usable),
walkers AS MATERIALIZED (SELECT row_number() OVER () AS walker, * FROM (<rows>)),
walk AS (
    SELECT walker, trail, tree, 0 AS node, unnest(<known>) AS known, 1::DOUBLE AS weight, leaf
    FROM walkers JOIN nodes USING (trail) WHERE node = 0
    UNION ALL
    SELECT walk.walker, walk.trail, walk.tree, child.node, known,
           CASE WHEN (known >> (split.slot - 1)) & 1 = 1 THEN weight ELSE weight * child.cover / split.cover END,
           child.leaf
    FROM walk JOIN walkers USING (walker)
    JOIN (SELECT *, unnest([yes_node, no_node]) AS way FROM nodes WHERE leaf IS NULL) split
      ON split.trail = walk.trail AND split.tree = walk.tree AND split.node = walk.node
    JOIN nodes child ON child.trail = walk.trail AND child.tree = walk.tree AND child.node = way
    WHERE (known >> (split.slot - 1)) & 1 = 0
       OR (way = split.yes_node) = ([prcp, prcp_3d, prcp_5d, tmax_5d][split.slot] < split.threshold))
"""

# Scores the rows substituted for <rows>.
SCORED_ROWS = f"""
{_TREE_TRAVERSAL.replace("<known>", "[15]")}
SELECT walkers.*, base_margin + leaves AS margin, 1 / (1 + exp(-margin)) AS chance
FROM walkers JOIN (SELECT walker, sum(leaf) AS leaves FROM walk GROUP BY walker) USING (walker)
JOIN trail_models USING (trail)
"""

# Exact Shapley values: the weighted sum of a feature's marginal contributions over all subsets that exclude it.
_ATTRIBUTION_ROWS = f"""
{_TREE_TRAVERSAL.replace("<known>", "range(16)")},
worth AS MATERIALIZED (
    SELECT walker, known, any_value(base_margin) + sum(weight * leaf) AS worth
    FROM walk JOIN trail_models USING (trail) GROUP BY walker, known),
players AS (
    SELECT *, list_position({_FEATURES}, feature) AS slot
    FROM (SELECT walkers.*, unnest(features) AS feature FROM walkers JOIN trail_models USING (trail)))
SELECT trail, day, feature, [prcp, prcp_3d, prcp_5d, tmax_5d][slot] AS value,
       sum((joined.worth - lacking.worth) / [4, 12, 12, 4][bit_count(lacking.known) + 1]) AS attribution,
       max(lacking.worth) FILTER (lacking.known = 0) AS base, max(joined.worth) FILTER (joined.known = 15) AS margin
FROM players JOIN worth lacking USING (walker)
JOIN worth joined ON joined.walker = players.walker AND joined.known = lacking.known + (1 << (slot - 1))
WHERE (lacking.known >> (slot - 1)) & 1 = 0 GROUP BY ALL
"""

_TRAIN, _VALIDATION, _TEST = (
    f"FROM ({SPLIT_DAYS}) WHERE split = '{name}'"
    for name in ("train", "validation", "test")
)

MODEL_STORE_RELOAD = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({MODEL_NODES}),
levels AS (
    SELECT *, 0 AS level FROM nodes WHERE node = 0
    UNION ALL
    SELECT nodes.*, level + 1
    FROM (SELECT trail, tree, level, unnest([yes_node, no_node]) AS node FROM levels)
    JOIN nodes USING (trail, tree, node))
SELECT trail, array_to_string(features, ',') AS features, base_margin, count(DISTINCT tree)::INT AS trees,
       count(feature)::INT AS splits, count(leaf)::INT AS leaves, max(level) AS depth,
       min(leaf) AS lowest_leaf, max(leaf) AS highest_leaf
FROM levels JOIN trail_models USING (trail) GROUP BY ALL
"""

SCORE_FORECASTS = f"SELECT trail, day, chance, {BAND} AS band FROM ({SCORED_ROWS.replace('<rows>', SCORING_TABLE)})"

FORECAST_REASONS = f"""
SELECT trail, day, 1 / (1 + exp(-margin)) AS chance, feature, value, attribution
FROM ({_ATTRIBUTION_ROWS.replace("<rows>", SCORING_TABLE)})
QUALIFY row_number() OVER (PARTITION BY trail, day ORDER BY round(abs(attribution), 9) DESC, feature) = 1
"""

MODEL_COVERAGE = f"""
SELECT trail, count(coming) AS scoring_rows, count(*) FILTER (split = 'test') AS test_rows,
       CASE WHEN count(usable) = 0 THEN 'no_model' WHEN NOT bool_or(usable) THEN 'unusable_model'
            WHEN scoring_rows = 0 THEN 'no_scoring_rows' ELSE 'scored' END AS verdict,
       count(usable) > 0 AND test_rows = 0 AS untested
FROM (SELECT trail, true AS coming FROM ({SCORING_TABLE})
      UNION ALL BY NAME SELECT trail, split FROM ({SPLIT_DAYS})
      UNION ALL BY NAME SELECT trail, {_IS_USABLE} AS usable FROM trail_models)
GROUP BY trail
"""

MODEL_FEATURES = f"""
SELECT listed.trail, listed.feature, position::INT AS position, count(gain)::INT AS splits,
       coalesce(avg(gain), 0) AS mean_gain
FROM (SELECT trail, unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS position
      FROM trail_models) listed
LEFT JOIN ({MODEL_NODES}) nodes ON nodes.trail = listed.trail AND tested = listed.feature
GROUP BY ALL
"""

MISSING_FEATURES = f"""
SELECT trail, feature, position, splits FROM ({MODEL_FEATURES})
WHERE feature NOT IN ('trail', 'day', 'prcp', 'prcp_3d', 'prcp_5d', 'tmax_5d')
"""

FEATURE_IMPORTANCE = f"""
SELECT *, (row_number() OVER (PARTITION BY trail ORDER BY round(importance, 9) DESC, feature))::INT AS place
FROM (SELECT trail, feature, splits,
             coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY trail), 0), 0) AS importance
      FROM ({MODEL_FEATURES}))
"""

_GRADE_INDEX = "1 + len([limit_ FOR limit_ IN [30, 40, 50, 60] IF round_even(100 * log_loss, 0) > limit_])"
GRADE = f"['Great', 'Good', 'Average', 'Below Average', 'Poor'][{_GRADE_INDEX}]"

VALIDATION_LOG_LOSS = f"""
SELECT *, round_even(100 * log_loss, 0) / 100 AS rounded_loss, {GRADE} AS grade,
       ['g', 'lightgreen', 'grey', 'orange', 'r'][{_GRADE_INDEX}] AS colour
FROM (SELECT trail, count(*) AS validation_rows, {MEAN_LOG_LOSS} AS log_loss
      FROM ({SCORED_ROWS.replace("<rows>", _VALIDATION)}) GROUP BY trail)
"""

HOLDOUT_AUC = f"""
SELECT trail, {CLASSES_AND_AUC}
FROM (SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank
      FROM ({SCORED_ROWS.replace("<rows>", _TEST)}) WINDOW ranking AS (PARTITION BY trail ORDER BY round(margin, 9)))
GROUP BY trail
"""

MODEL_SCORECARD = f"""
SELECT trail, rounded_loss, grade, auc, (row_number() OVER (ORDER BY rounded_loss DESC, trail))::INT AS place
FROM ({VALIDATION_LOG_LOSS}) JOIN ({HOLDOUT_AUC}) USING (trail)
"""

BOOSTING_CURVE = f"""
{_TREE_TRAVERSAL.replace("<known>", "[15]").replace("<rows>", _VALIDATION)},
steps AS (
    SELECT walker, tree + 1 AS trees, leaf FROM walk WHERE leaf IS NOT NULL
    UNION ALL SELECT walker, 0, base_margin FROM walkers JOIN trail_models USING (trail) WHERE {_IS_USABLE}),
losses AS (
    SELECT trail, trees, {MEAN_LOG_LOSS} AS log_loss
    FROM (SELECT *, 1 / (1 + exp(-sum(leaf) OVER (PARTITION BY walker ORDER BY trees))) AS chance FROM steps)
    JOIN walkers USING (walker) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY trail ORDER BY round(log_loss, 9), trees) = 1 AS best FROM losses
"""

TRAINING_ATTRIBUTIONS = (
    f"SELECT * EXCLUDE (margin) FROM ({_ATTRIBUTION_ROWS.replace('<rows>', _TRAIN)})"
)

ATTRIBUTION_SUMMARY = f"""
SELECT trail, feature, count(*) AS row_count, avg(abs(attribution)) AS mean_abs,
       min(attribution) AS lowest, max(attribution) AS highest,
       (row_number() OVER (PARTITION BY trail ORDER BY round(mean_abs, 9) DESC, feature))::INT AS place
FROM ({TRAINING_ATTRIBUTIONS}) GROUP BY trail, feature
"""

ATTRIBUTIONS_CSV = f"""
SELECT trail, day, any_value(base) AS base, max(attribution) FILTER (feature = 'prcp') AS prcp,
       max(attribution) FILTER (feature = 'prcp_3d') AS prcp_3d,
       max(attribution) FILTER (feature = 'prcp_5d') AS prcp_5d,
       max(attribution) FILTER (feature = 'tmax_5d') AS tmax_5d
FROM ({TRAINING_ATTRIBUTIONS}) GROUP BY trail, day
"""

_REWEIGHTED = " UNION ALL ".join(
    f"SELECT '{name}' AS weighting, * FROM ({SCORING_BACKFILL.replace('least(pop, 1)', factor)})"
    for name, factor in {
        "raw": "1",
        "linear": "least(pop, 1)",
        "squared": "(pop * pop)",
    }.items()
)

RAIN_WEIGHTING_REPLAY = f"""
WITH pairs AS (
    SELECT weighting, (day - run_date)::INT AS lead_days, chance, (status <> 'closed')::INT AS target
    FROM ({SCORED_ROWS.replace("<rows>", _REWEIGHTED)}) JOIN ({STATUS_PANEL}) USING (trail, day)
    WHERE status IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY lead_days ORDER BY round(log_loss, 9), weighting) = 1 AS best
FROM (SELECT weighting, lead_days, count(*) AS pairs, {MEAN_LOG_LOSS} AS log_loss,
             avg(((chance >= 0.5) = (target = 1))::INT) AS accuracy
      FROM pairs GROUP BY ALL)
"""
