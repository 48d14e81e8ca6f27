"""DuckDB reference SQL for `pregame.queries.players`. History features use a plain join to all earlier games."""

from pregame.queries.games_sql import WITH_GAMES

_WITH_STARTS = f"{WITH_GAMES}, starts AS (SELECT event, min(start_time) AS event_start FROM games GROUP BY 1)"

PLAYER_HISTORY = f"""{_WITH_STARTS}
SELECT e.event, e.player, count(h.score) AS prior_games, avg(h.score) AS mean_score,
       avg((h.outcome = 'draw')::INT) AS draw_share, avg((h.result = 'timeout')::INT) AS timeout_share,
       list_avg(list(h.score ORDER BY h.end_time DESC, h.seq DESC, h.turn DESC)[1:3]) AS recent_score
FROM (SELECT DISTINCT event, player, event_start FROM sides JOIN starts USING (event)) e
LEFT JOIN sides h
  ON h.player = e.player AND h.event != e.event AND h.end_time < e.event_start AND h.score IS NOT NULL
GROUP BY ALL"""

HEAD_TO_HEAD = f"""{_WITH_STARTS},
meetings AS (
    SELECT event, end_time, player, opponent, if(turn = 0, white_score, 1 - white_score) AS score
    FROM sides WHERE label IS NOT NULL AND player != opponent)
SELECT g.seq, count(m.score) AS h2h_games, count(*) FILTER (m.score = 1) AS h2h_wins,
       count(*) FILTER (m.score = 0.5) AS h2h_draws, count(*) FILTER (m.score = 0) AS h2h_losses
FROM games g JOIN starts USING (event)
LEFT JOIN meetings m
  ON m.player = white_player AND m.opponent = black_player AND m.event != g.event AND m.end_time < event_start
GROUP BY ALL"""

OPENING_REPERTOIRE = f"""{_WITH_STARTS},
openings AS (
    SELECT e.event, e.player, e.colour, h.eco, count(h.eco) AS times
    FROM (SELECT DISTINCT event, player, colour, event_start FROM sides JOIN starts USING (event)) e
    LEFT JOIN sides h ON h.player = e.player AND h.colour = e.colour AND h.event != e.event
                     AND h.end_time < e.event_start AND h.eco != ''
    GROUP BY ALL)
SELECT event, player, colour, sum(times)::BIGINT AS prior_games, count(eco) AS n_openings,
       first(eco ORDER BY times DESC, eco) AS top_eco, max(times) / nullif(sum(times), 0) AS top_share
FROM openings GROUP BY ALL"""

PROFILES_BEFORE_GAMES = f"""{WITH_GAMES},
known AS (
    SELECT seq, colour, title, rapid_rating, bullet_rating
    FROM sides JOIN player_snapshots ON lower(username) = player AND fetched_at < start_time
    QUALIFY row_number() OVER (PARTITION BY seq, colour ORDER BY fetched_at DESC, snapshot_id DESC) = 1)
SELECT seq, w.title AS white_title, w.rapid_rating AS white_rapid_rating,
       w.bullet_rating AS white_bullet_rating, b.title AS black_title,
       b.rapid_rating AS black_rapid_rating, b.bullet_rating AS black_bullet_rating
FROM games
LEFT JOIN (FROM known WHERE colour = 'white') w USING (seq)
LEFT JOIN (FROM known WHERE colour = 'black') b USING (seq)"""

STANDINGS = f"""{WITH_GAMES},
finals AS (SELECT event, player, sum(score) AS final FROM sides GROUP BY ALL),
totals AS (
    SELECT s.event, s.player, count(score) AS games_played, coalesce(sum(score), 0) AS points,
           coalesce(sum(final) FILTER (score IS NOT NULL), 0) AS opponent_points
    FROM sides s LEFT JOIN finals f ON f.event = s.event AND f.player = s.opponent AND f.player != s.player
    GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY event ORDER BY points DESC, opponent_points DESC) AS place FROM totals"""

RATING_TIMING = f"""{WITH_GAMES},
moves AS (
    SELECT event, round_number - lag(round_number) OVER w AS step, rating - lag(rating) OVER w AS move,
           lag(outcome) OVER w || '/' || outcome AS results
    FROM sides WINDOW w AS (PARTITION BY event, player ORDER BY round_number, seq, turn)),
telling AS (
    SELECT event, (move > 0) = (results = 'win/loss') AS is_pre_game
    FROM moves WHERE step = 1 AND move != 0 AND results IN ('win/loss', 'loss/win'))
SELECT event, count(*) FILTER (is_pre_game) AS n_pre_game, count(*) FILTER (NOT is_pre_game) AS n_post_game,
       avg(is_pre_game::INT) AS pre_game_share
FROM telling GROUP BY ALL"""

FAIR_PLAY_IMPACT = f"""{WITH_GAMES},
played AS (
    SELECT player, seq, verdict, score, 1 / (1 + pow(10, (opponent_rating - rating) / 400)) AS expected
    FROM sides JOIN judged USING (seq))
SELECT account AS player, count(DISTINCT seq) AS n_games,
       count(DISTINCT seq) FILTER (verdict = 'fair_play') AS n_dropped,
       coalesce(sum(score) FILTER (expected IS NOT NULL), 0) AS points,
       coalesce(sum(expected) FILTER (score IS NOT NULL), 0) AS expected_points
FROM accounts LEFT JOIN played ON played.player = account
WHERE account != '' GROUP BY 1"""

CLOCK_USAGE = rf"""{WITH_GAMES},
texts AS (
    SELECT seq, turn, player, regexp_extract_all(pgn, '\[%clk (\d+:\d\d:\d\d(?:\.\d+)?)\]', 1) AS clocks
    FROM sides),
readings AS (
    SELECT seq, turn, player, generate_subscripts(clocks, 1) AS ply, split(unnest(clocks), ':')::DOUBLE[] AS t
    FROM texts),
timed AS (
    SELECT seq, turn, player, count(*) AS moves, arg_max(t[1] * 3600 + t[2] * 60 + t[3], ply) AS final,
           min(t[1] * 3600 + t[2] * 60 + t[3]) AS lowest
    FROM readings WHERE (ply - 1) % 2 = turn GROUP BY ALL)
SELECT player, count(*) AS clocked_games, sum(moves)::BIGINT AS n_moves, avg(final) AS mean_final_seconds,
       avg((lowest < 10)::INT) AS time_trouble_share
FROM timed GROUP BY ALL"""


def _connected_components_sql(nodes_sql: str) -> str:
    """Build SQL mapping each `node` in `nodes_sql` to its minimum reachable node via symmetric edges `links(a, b)`."""
    return f"""
    WITH RECURSIVE reached(node, least_node) USING KEY (node) AS (
        SELECT node, node FROM ({nodes_sql})
        UNION ALL
        SELECT b, min(news.least_node)
        FROM reached news JOIN links ON a = news.node JOIN recurring.reached known ON known.node = b
        WHERE news.least_node < known.least_node GROUP BY b)
    FROM reached"""


PLAYER_POOLS = f"""{WITH_GAMES},
links AS MATERIALIZED (SELECT DISTINCT player AS a, opponent AS b FROM sides)
SELECT node AS player, least_node AS pool, count(*) OVER (PARTITION BY least_node) AS pool_size
FROM ({_connected_components_sql("SELECT DISTINCT a AS node FROM links")})"""

LINKED_COPIES = f"""{WITH_GAMES},
links AS MATERIALIZED (
    SELECT x.seq AS a, y.seq AS b FROM records x JOIN records y USING (uuid) WHERE uuid != ''
    UNION SELECT x.seq, y.seq FROM records x JOIN records y USING (game_url) WHERE game_url != '')
SELECT node AS seq, least_node AS first_seq, count(*) OVER cluster AS cluster_size,
       count(games.seq) OVER cluster AS n_survivors
FROM ({_connected_components_sql("SELECT seq AS node FROM records")}) LEFT JOIN games ON games.seq = node
WINDOW cluster AS (PARTITION BY least_node)"""
