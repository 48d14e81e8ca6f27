"""DuckDB reference SQL for the final results of `pregame.queries.streams` that have no equivalent batch query."""

from pregame.functions.urls import TOURNAMENT_URL
from pregame.queries.evaluation_sql import RUN_METRICS
from pregame.queries.games_sql import AUDIT_COUNTS, FORM_OF_SCORES, WITH_GAMES
from pregame.queries.mining_sql import (
    FETCHED_CTE,
    GAME_FIELDS,
    items,
    trailing_number_sql,
)

DISTINCT_GAMES = (
    f"{WITH_GAMES} SELECT seq, game_key, event, round_number, group_number FROM games"
)
AUDIT_BY_EVENT = f"{WITH_GAMES} SELECT event, {AUDIT_COUNTS} FROM judged GROUP BY event"
MONITORED_METRICS = (
    f"SELECT run_id, n_rows, accuracy, recall_draw, log_loss FROM ({RUN_METRICS})"
)

HOURLY_OUTCOMES = f"""{WITH_GAMES}
SELECT date_trunc('hour', end_time) AS hour_start, count(*) AS n_games, count(*) FILTER (label = 'win') AS n_win,
       count(*) FILTER (label = 'draw') AS n_draw, count(*) FILTER (label = 'loss') AS n_loss,
       count(*) FILTER (label = 'win' AND rating_diff < 0 OR label = 'loss' AND rating_diff > 0) AS n_upsets
FROM games WHERE end_time IS NOT NULL GROUP BY 1"""

CURRENT_FORM = f"""{WITH_GAMES},
all_scores AS (
    SELECT event, player, max(round_number) AS last_round,
           coalesce(list(score ORDER BY round_number DESC, seq DESC, turn DESC) FILTER (score IS NOT NULL),
                    []) AS scores
    FROM sides GROUP BY ALL)
SELECT event, player, last_round, {FORM_OF_SCORES} FROM all_scores"""

FETCHED_GAMES = f"""WITH {FETCHED_CTE},
answers AS (
    SELECT url AS group_url, split(rtrim(url[{len(TOURNAMENT_URL) + 1}:], '/'), '/') AS path, body
    FROM fetched WHERE starts_with(url, '{TOURNAMENT_URL}'))
SELECT group_url, game_pos, path[1] AS slug, {trailing_number_sql("path[2]")} AS round_number,
       {trailing_number_sql("path[3]")} AS group_number, {GAME_FIELDS}
FROM (SELECT group_url, path, {items("games", "JSON", "game", "game_pos")}
      FROM answers WHERE len(path) = 3 AND NOT list_contains(path, ''))"""
