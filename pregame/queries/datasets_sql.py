"""DuckDB reference queries for `pregame.queries.datasets`."""

from pregame.schemas import DATASET, NON_FEATURES

_FEATURES = [name for name in DATASET if name not in NON_FEATURES]
_FINITE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in _FEATURES)
_IS_COMPLETE = f"coalesce(label IN ('win', 'draw', 'loss') AND {_FINITE}, false)"

WITH_SPLITS = f"""
WITH complete AS (FROM labeled_games WHERE {_IS_COMPLETE}),
temporal AS (
    SELECT *, 'temporal_holdout__test_' || max(event) OVER () AS split,
           if(event = max(event) OVER (), 'test', 'train') AS split_part
    FROM complete),
shares AS (
    SELECT label, count(*) AS n, sum(n) OVER ()::BIGINT AS total, ceil(sum(n) OVER () / 4)::BIGINT AS places
    FROM complete GROUP BY label),
quotas AS (
    SELECT label, n, n * places // total
               + (row_number() OVER (ORDER BY n * places % total DESC, label)
                  <= places - sum(n * places // total) OVER ())::INT AS quota
    FROM shares),
split_counts AS (
    SELECT 'pooled_75-25' AS split, label, n - quota AS train, quota AS test FROM quotas
    UNION ALL
    SELECT split, label, count(*) FILTER (split_part = 'train'), count(*) FILTER (split_part = 'test')
    FROM temporal GROUP BY ALL)"""

TEMPORAL_SPLIT = f"{WITH_SPLITS} SELECT row_id, event, split, split_part FROM temporal"
FIRST_ROWS = "FROM labeled_games ORDER BY row_id LIMIT 3"

_EMPTY_CELL = {"string": "''", "double": "'NaN'::DOUBLE", "bigint": "NULL"}
CSV_ROUND_TRIP = f"""
SELECT row_id, {", ".join(f"nullif({name}, {_EMPTY_CELL[data_type]}) AS {name}" for name, data_type in DATASET.items())}
FROM labeled_games"""

FEATURE_MATRIX = f"""{WITH_SPLITS}
SELECT row_id, label, dense_rank() OVER (ORDER BY label) - 1 AS label_index, {", ".join(_FEATURES)}
FROM complete"""

LABEL_DISTRIBUTION = """
SELECT label, count(*) AS n_rows, count(*) / (SELECT count(*) FROM labeled_games) AS share,
       row_number() OVER (ORDER BY count(*) DESC, label) AS place
FROM labeled_games WHERE label IS NOT NULL GROUP BY label"""

EVENT_PROFILE = f"""
SELECT event, row_number() OVER (ORDER BY event) AS event_rank, count(*) AS n_rows,
       count(*) FILTER ({_IS_COMPLETE}) AS n_complete,
       (SELECT count(*) FROM labeled_games) AS dataset_rows, {len(_FEATURES)}::BIGINT AS n_features
FROM labeled_games WHERE event IS NOT NULL GROUP BY event"""

VIOLATIONS = f"""{WITH_SPLITS}
SELECT row_id, 'incomplete' AS violation FROM labeled_games WHERE NOT {_IS_COMPLETE}
UNION ALL SELECT row_id, 'no_event' FROM labeled_games WHERE event IS NULL
UNION ALL SELECT row_id, 'repeated_url' FROM labeled_games g
    WHERE game_url != '' AND EXISTS (FROM labeled_games h WHERE h.game_url = g.game_url AND h.row_id < g.row_id)
UNION ALL SELECT row_id, 'rating_math' FROM complete
    WHERE rating_diff != white_rating - black_rating OR abs_rating_diff != abs(white_rating - black_rating)
       OR abs(mean_rating - (white_rating + black_rating) / 2) > 1e-9
UNION ALL SELECT row_id, 'elo_math' FROM complete
    WHERE abs(elo_expected_white - 1 / (1 + pow(10, (black_rating - white_rating) / 400))) > 1e-9
UNION ALL SELECT row_id, 'points_math' FROM complete
    WHERE abs(in_tourn_points_diff_pre - (in_tourn_white_points_pre - in_tourn_black_points_pre)) > 1e-9
UNION ALL SELECT row_id, 'form_range' FROM complete
    WHERE in_tourn_white_points_pre > in_tourn_white_games_played
       OR in_tourn_black_points_pre > in_tourn_black_games_played
       OR abs(in_tourn_white_streak) > in_tourn_white_games_played
       OR abs(in_tourn_black_streak) > in_tourn_black_games_played
UNION ALL SELECT row_id, 'first_round_form' FROM complete
    WHERE round_number = 1 AND (in_tourn_white_games_played != 0 OR in_tourn_black_games_played != 0)"""

FEATURE_DRIFT = f"""{WITH_SPLITS},
long AS (
    FROM (SELECT split_part, COLUMNS({_FEATURES})::DOUBLE FROM temporal)
    UNPIVOT (value FOR feature IN ({", ".join(_FEATURES)}))),
below AS (
    SELECT *, count(*) FILTER (split_part = 'train') OVER up_to
                  / count(*) FILTER (split_part = 'train') OVER whole
              - count(*) FILTER (split_part = 'test') OVER up_to
                  / count(*) FILTER (split_part = 'test') OVER whole AS gap
    FROM long WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (split_part = 'train') AS train_mean,
       avg(value) FILTER (split_part = 'test') AS test_mean, max(abs(gap)) AS ks_distance
FROM below GROUP BY ALL"""

ELO_FIT = f"""{WITH_SPLITS}
SELECT floor(rating_diff / 100)::BIGINT * 100 AS gap_band, floor(mean_rating / 200)::BIGINT * 200 AS level_band,
       count(*) AS n_games, avg((label = 'draw')::INT) AS draw_share,
       avg((label = 'win')::INT + (label = 'draw')::INT / 2) AS mean_score,
       avg(elo_expected_white) AS mean_expected
FROM complete GROUP BY ALL"""

STREAK_EFFECT = f"""{WITH_SPLITS}
SELECT streak, count(*) AS n_sides, avg((label = won)::INT + (label = 'draw')::INT / 2) AS mean_score,
       avg(expected) AS mean_expected
FROM (SELECT in_tourn_white_streak AS streak, label, 'win' AS won, elo_expected_white AS expected FROM complete
      UNION ALL SELECT in_tourn_black_streak, label, 'loss', 1 - elo_expected_white FROM complete)
GROUP BY ALL"""

SPLIT_SUMMARY = f"""{WITH_SPLITS}
SELECT split, sum(train)::BIGINT AS n_train, sum(test)::BIGINT AS n_test,
       sum(if(label = 'win', test, 0))::BIGINT AS test_win,
       sum(if(label = 'draw', test, 0))::BIGINT AS test_draw,
       sum(if(label = 'loss', test, 0))::BIGINT AS test_loss
FROM split_counts GROUP BY ALL"""

_STANDARD_SCORE = """
    ({0} - avg({0}) FILTER (split_part = 'train') OVER ())
        / coalesce(nullif(stddev_pop({0}) FILTER (split_part = 'train') OVER (), 0), 1) AS {0}"""
STANDARDIZED_FEATURES = f"""{WITH_SPLITS}
SELECT row_id, split_part, {", ".join(map(_STANDARD_SCORE.format, _FEATURES))} FROM temporal"""

CLASS_WEIGHTS = f"""{WITH_SPLITS}
SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_index, count(*) AS n_rows,
       sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM temporal WHERE split_part = 'train' GROUP BY label"""
