"""DuckDB reference queries that give the expected results of the dataset jobs in tests."""

from mudcast.plans.features_sql import (
    SCORING_DAYS,
    LABELLED_DAYS,
    SCORING_BACKFILL,
    TRAINING_TABLE,
)

SPLIT_DAYS = f"""
SELECT * EXCLUDE (digit),
       CASE WHEN digit <= '8' THEN 'train' WHEN digit <= 'b' THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, md5('42:' || trail || ':' || strftime(day, '%Y-%m-%d'))[1] AS digit FROM ({TRAINING_TABLE}))
"""

SPLIT_ASSIGNMENT = f"SELECT trail, day, target, split FROM ({SPLIT_DAYS})"

CLASS_WEIGHT = f"""
SELECT split, count(DISTINCT trail) AS trails, count(*) FILTER (target = 0) AS negatives,
       count(*) FILTER (target = 1) AS positives,
       CASE WHEN negatives * positives = 0 THEN 1 ELSE negatives / positives END AS weight
FROM ({SPLIT_DAYS}) GROUP BY split
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}"
    for name in ("awnd", "tmax", "prcp", "tmax_5d", "prcp_5d")
)

STANDARDIZED_FEATURES = f"SELECT trail, day, {_Z_SCORES} FROM ({LABELLED_DAYS})"


def _principal_component_sql(x: str, y: str, z: str) -> str:
    """Build a query for the first principal component of three columns, as ``means`` and ``factors`` lists.

    The dominant eigenvector is found by repeatedly squaring the correlation matrix (power iteration).
    """
    pairs = zip("abcdef", [(x, x), (x, y), (x, z), (y, y), (y, z), (z, z)])
    correlations = (
        f"coalesce(nullif(corr({left}, {right}), 'NaN'), 0) AS {name}"
        for name, (left, right) in pairs
    )
    return f"""
    WITH RECURSIVE moments AS MATERIALIZED (
        SELECT [avg({x}), avg({y}), avg({z})] AS means, [stddev_pop({x}), stddev_pop({y}), stddev_pop({z})] AS spreads,
               {", ".join(correlations)}
        FROM ({LABELLED_DAYS})),
    powers AS (
        SELECT 0 AS step, a, b, c, d, e, f FROM moments
        UNION ALL
        SELECT step + 1, (a * a + b * b + c * c) / t, (a * b + b * d + c * e) / t, (a * c + b * e + c * f) / t,
               (b * b + d * d + e * e) / t, (b * c + d * e + e * f) / t, (c * c + e * e + f * f) / t
        FROM (SELECT *, a * a + d * d + f * f + 2 * (b * b + c * c + e * e) AS t FROM powers) WHERE step < 20)
    SELECT means, [coalesce(direction[n] / nullif(spreads[n], 0), 0) FOR n IN [1, 2, 3]] AS factors
    FROM moments, (
        SELECT CASE WHEN a > 0 THEN [sqrt(a), b / sqrt(a), c / sqrt(a)] WHEN d > 0 THEN [0, sqrt(d), e / sqrt(d)]
                    ELSE [0, 0, 1] END AS direction
        FROM powers WHERE step = 20)"""


def _projection_sql(pca_alias: str, *columns: str) -> str:
    return " + ".join(
        f"({name} - {pca_alias}.means[{n}]) * {pca_alias}.factors[{n}]"
        for n, name in enumerate(columns, 1)
    )


SCORING_DAYS_WITH_COMPONENTS = f"""
SELECT days.*, {_projection_sql("daily", "awnd", "tmax", "prcp")} AS pc1_1d,
       {_projection_sql("lasting", "tmax_5d", "prcp_5d")} AS pc1_5d
FROM ({SCORING_DAYS}) days, ({_principal_component_sql("awnd", "tmax", "prcp")}) daily,
     ({_principal_component_sql("tmax_5d", "prcp_5d", "0")}) lasting
"""

_UNPIVOT_FEATURES = "UNPIVOT (exact FOR feature IN (prcp, prcp_3d, prcp_5d, tmax_5d))"

FEATURE_DRIFT = f"""
WITH trained AS (
    SELECT feature, round(exact, 6) AS x, count(*) AS trained, sum(exact) AS trained_sum
    FROM ({TRAINING_TABLE}) {_UNPIVOT_FEATURES} GROUP BY ALL),
scored AS MATERIALIZED (
    SELECT run_date, feature, round(exact, 6) AS x, count(*) AS scored, sum(exact) AS scored_sum
    FROM ({SCORING_BACKFILL}) {_UNPIVOT_FEATURES} GROUP BY ALL),
steps AS (
    SELECT *, coalesce(sum(trained) OVER (run ORDER BY x), 0) / sum(trained) OVER run
              - coalesce(sum(scored) OVER (run ORDER BY x), 0) / sum(scored) OVER run AS gap,
           min(x) FILTER (trained > 0) OVER run AS lowest, max(x) FILTER (trained > 0) OVER run AS highest
    FROM (FROM trained JOIN (SELECT DISTINCT run_date, feature FROM scored) USING (feature)
          UNION ALL BY NAME FROM scored)
    WINDOW run AS (PARTITION BY run_date, feature))
SELECT run_date, feature, sum(trained_sum) / sum(trained) AS training_mean,
       sum(scored_sum) / sum(scored) AS scoring_mean, max(abs(gap)) AS distance,
       coalesce(sum(scored) FILTER (x < lowest OR x > highest), 0)::BIGINT AS outside
FROM steps GROUP BY run_date, feature
"""
