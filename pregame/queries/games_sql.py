"""DuckDB reference queries for `pregame.queries.games`.

These favour clarity over scalability: for example, the form features join each round to all earlier games.
"""

from pregame import schemas

RECORDS_CTE = """
records AS (
    SELECT * EXCLUDE (url, white, black), url AS game_url,
           white.username AS white_username, black.username AS black_username,
           white.rating AS white_rating, black.rating AS black_rating,
           white.result AS white_result, black.result AS black_result
    FROM game_records),
removals AS (SELECT * FROM fair_play_removals)"""

# CTEs for every pipeline step, from the `records` and `removals` inputs to the final dataset.
PIPELINE_CTES = """
codes AS (
    SELECT 'win' AS code, 'win' AS outcome, 1.0::DOUBLE AS score
    UNION ALL SELECT unnest(['agreed', 'repetition', 'stalemate', 'insufficient', '50move',
                             'timevsinsufficient']), 'draw', 0.5
    UNION ALL SELECT unnest(['checkmated', 'timeout', 'resigned', 'lose', 'abandoned', 'kingofthehill',
                             'threecheck', 'bughousepartnerlose']), 'loss', 0.0),
described AS (
    SELECT r.*, coalesce(nullif(uuid, ''), nullif(game_url, '')) AS game_key,
           lower(nullif(white_username, '')) AS white_player,
           lower(nullif(black_username, '')) AS black_player,
           w.outcome AS white_outcome, b.outcome AS black_outcome,
           w.score AS white_score, b.score AS black_score,
           CASE WHEN b.score IS NULL OR w.score + b.score = 1 THEN w.outcome END AS label,
           white_rating - black_rating AS rating_diff, abs(white_rating - black_rating) AS abs_rating_diff,
           (white_rating + black_rating) / 2 AS mean_rating,
           1 / (1 + pow(10, (black_rating - white_rating) / 400)) AS elo_expected_white
    FROM records r
    LEFT JOIN codes w ON w.code = white_result
    LEFT JOIN codes b ON b.code = black_result),
games AS (SELECT * FROM described QUALIFY game_key IS NULL OR seq = min(seq) OVER (PARTITION BY game_key)),
sides AS (
    SELECT *, 'white' AS colour, 0 AS turn, white_player AS player, black_player AS opponent,
           white_rating AS rating, black_rating AS opponent_rating, white_result AS result,
           white_outcome AS outcome, white_score AS score
    FROM games WHERE white_player IS NOT NULL
    UNION ALL
    SELECT *, 'black', 1, black_player, white_player, black_rating, white_rating, black_result,
           black_outcome, black_score
    FROM games WHERE black_player IS NOT NULL),
earlier_scores AS (
    SELECT e.event, e.round_number, e.player,
           coalesce(list(h.score ORDER BY h.round_number DESC, h.seq DESC, h.turn DESC)
                    FILTER (h.score IS NOT NULL), []) AS scores
    FROM (SELECT DISTINCT event, round_number, player FROM sides) e
    LEFT JOIN sides h ON h.event = e.event AND h.player = e.player AND h.round_number < e.round_number
    GROUP BY ALL),
form AS (SELECT event, round_number, player, {form} FROM earlier_scores),
game_form AS (
    SELECT g.seq,
           coalesce(w.points, 0) AS in_tourn_white_points_pre,
           coalesce(b.points, 0) AS in_tourn_black_points_pre,
           coalesce(w.points, 0) - coalesce(b.points, 0) AS in_tourn_points_diff_pre,
           coalesce(w.streak, 0) AS in_tourn_white_streak,
           coalesce(b.streak, 0) AS in_tourn_black_streak,
           coalesce(w.games_played, 0) AS in_tourn_white_games_played,
           coalesce(b.games_played, 0) AS in_tourn_black_games_played,
           coalesce(w.recent_score, 0.5) AS in_tourn_white_recent_winrate,
           coalesce(b.recent_score, 0.5) AS in_tourn_black_recent_winrate
    FROM games g
    LEFT JOIN form w ON w.event = g.event AND w.round_number = g.round_number AND w.player = white_player
    LEFT JOIN form b ON b.event = g.event AND b.round_number = g.round_number AND b.player = black_player),
accounts AS (SELECT DISTINCT lower(username) AS account FROM removals WHERE username IS NOT NULL),
judged AS (
    SELECT *, CASE WHEN rules IS DISTINCT FROM 'chess' THEN 'wrong_rules'
                   WHEN time_class IS DISTINCT FROM 'blitz' THEN 'not_blitz'
                   WHEN rated IS NOT TRUE THEN 'unrated'
                   WHEN coalesce(white_player, '') IN (FROM accounts)
                     OR coalesce(black_player, '') IN (FROM accounts) THEN 'fair_play'
                   WHEN label IS NULL THEN 'unlabelable'
                   ELSE 'kept' END AS verdict
    FROM games),
dataset AS (
    SELECT seq, event, round_number, group_number, game_url, label, white_rating, black_rating,
           rating_diff, abs_rating_diff, mean_rating, elo_expected_white, game_form.* EXCLUDE (seq)
    FROM judged JOIN game_form USING (seq)
    WHERE verdict = 'kept')"""

# Player form features computed from the `scores` list, which must be sorted most recent first.
FORM_OF_SCORES = """
    coalesce(list_sum(scores), 0) AS points,
    len(scores) AS games_played,
    coalesce((2 * scores[1] - 1)
             * coalesce(list_position([s = scores[1] FOR s IN scores], false) - 1, len(scores)),
             0)::BIGINT AS streak,
    coalesce(list_avg(scores[1:3]), 0.5) AS recent_score"""

AUDIT_COUNTS = """
    count(*) AS total,
    count(*) FILTER (verdict = 'wrong_rules') AS dropped_wrong_rules,
    count(*) FILTER (verdict = 'not_blitz') AS dropped_not_blitz,
    count(*) FILTER (verdict = 'unrated') AS dropped_unrated,
    count(*) FILTER (verdict = 'fair_play') AS dropped_fair_play,
    count(*) FILTER (verdict = 'unlabelable') AS dropped_unlabelable,
    count(*) FILTER (verdict = 'kept') AS kept"""


def build_games_with_clause(input_ctes: str = RECORDS_CTE) -> str:
    """Build the WITH clause for the full pipeline. `input_ctes` must define `records` and `removals`."""
    return f"WITH {input_ctes}, {PIPELINE_CTES.format(form=FORM_OF_SCORES)}"


WITH_GAMES = build_games_with_clause()

DATASET = f"{WITH_GAMES} FROM dataset"
FILTER_AUDIT = f"{WITH_GAMES} SELECT {AUDIT_COUNTS} FROM judged"
VERDICTS = f"{WITH_GAMES} SELECT seq, event, verdict FROM judged"
LABELS = f"{WITH_GAMES} SELECT seq, white_outcome, black_outcome, label FROM described"
PRE_ROUND_FORM = f"{WITH_GAMES} FROM form"
GAME_FORM = f"{WITH_GAMES} FROM game_form"

APPEARANCES = f"""{WITH_GAMES}
SELECT seq, colour, event, round_number, player, opponent, outcome, score FROM sides"""

RATING_FEATURES = f"""{WITH_GAMES}
SELECT seq, round_number, white_rating, black_rating, rating_diff, abs_rating_diff, mean_rating,
       elo_expected_white
FROM described"""

DUPLICATE_COUNTS = f"""{WITH_GAMES}
SELECT seq, game_key, event, round_number, group_number,
       greatest(1, (SELECT count(*) FROM described c WHERE c.game_key = g.game_key)) AS n_copies
FROM games g"""

CONFLICTING_DUPLICATES = f"""{WITH_GAMES}
SELECT game_key, g.seq AS first_seq, count(*) AS n_copies,
       count(*) FILTER (c.event != g.event OR c.round_number != g.round_number
                        OR c.group_number != g.group_number) AS n_other_place,
       count(*) FILTER (c.white_result IS DISTINCT FROM g.white_result
                        OR c.black_result IS DISTINCT FROM g.black_result) AS n_other_result,
       count(*) FILTER (c.white_rating IS DISTINCT FROM g.white_rating
                        OR c.black_rating IS DISTINCT FROM g.black_rating) AS n_other_rating
FROM games g JOIN described c USING (game_key)
GROUP BY ALL
HAVING n_other_place + n_other_result + n_other_rating > 0"""

TIME_AND_FIELD_FEATURES = f"""{WITH_GAMES},
field AS (
    SELECT event, round_number, avg(rating) AS field_mean_rating
    FROM (SELECT event, round_number, unnest([white_rating, black_rating]) AS rating FROM games)
    GROUP BY ALL),
controls AS (
    SELECT seq, split(time_control, '+')::BIGINT[] AS parts
    FROM games WHERE regexp_full_match(time_control, '[0-9]{{1,9}}([+][0-9]{{1,9}})?'))
SELECT seq, parts[1] AS base_seconds, if(len(parts) = 1, 0, parts[2]) AS increment_seconds,
       field_mean_rating
FROM games JOIN field USING (event, round_number) LEFT JOIN controls USING (seq)"""

_FIRST_BATCH_CTES = f"""
records AS (
    WITH {RECORDS_CTE} FROM records WHERE 2 * seq <= (SELECT min(seq) + max(seq) FROM game_records)),
removals AS (FROM fair_play_removals WHERE event IN (SELECT event FROM records))"""

DATASET_CHANGES = f"""
WITH earlier AS ({build_games_with_clause(_FIRST_BATCH_CTES)} FROM dataset), later AS ({DATASET})
SELECT seq, CASE WHEN seq NOT IN (SELECT seq FROM earlier) THEN 'inserted'
                 WHEN seq IN (SELECT seq FROM (FROM later INTERSECT FROM earlier)) THEN 'unchanged'
                 ELSE 'updated' END AS row_change,
       * EXCLUDE (seq)
FROM later
UNION ALL
SELECT seq, 'deleted', * EXCLUDE (seq) FROM earlier WHERE seq NOT IN (SELECT seq FROM later)"""

_MODEL_INPUTS = [name for name in schemas.DATASET if name not in schemas.NON_FEATURES]

# Expected leakage: default features never leak, final points leak current and later scores, and accuracy always leaks.
LEAKS = f"""{WITH_GAMES},
finals AS (SELECT event, player AS white_player, sum(score) AS points FROM sides GROUP BY ALL),
features AS (SELECT unnest({_MODEL_INPUTS} || ['white_final_points', 'white_accuracy']) AS feature)
SELECT feature, round_number, count(*) AS n_games,
       count(*) FILTER (CASE feature WHEN 'white_final_points' THEN points != in_tourn_white_points_pre
                                     WHEN 'white_accuracy' THEN isfinite(accuracies.white) END) AS n_leaked
FROM games JOIN game_form USING (seq) LEFT JOIN finals USING (event, white_player), features
GROUP BY ALL"""
