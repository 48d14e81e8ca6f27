"""DuckDB reference queries for `pregame.queries.mining`."""

from pregame.functions.urls import TOURNAMENT_URL
from pregame.queries.games_sql import build_games_with_clause

_IS_VALID = "coalesce(json_type(try_cast(body AS JSON)) != 'NULL', false)"


def _url_key_sql(url: str) -> str:
    return f"left(sha256({url}), 24)"


def trailing_number_sql(url: str) -> str:
    """Build SQL that parses a URL's last segment as an integer, defaulting to 0."""
    return f"coalesce(try_cast(regexp_extract({url}, '(?:^|/)([+-]?[0-9]+)/*$', 1) AS BIGINT), 0)"


def items(field: str, element_type: str, item_alias: str, position_alias: str) -> str:
    """Build SQL that explodes a JSON array in `body` into one row per element, with its zero-based position."""
    array_expr = f"""from_json(body -> '{field}', '["{element_type}"]')"""
    return f"unnest({array_expr}) AS {item_alias}, generate_subscripts({array_expr}, 1) - 1 AS {position_alias}"


def _rating_sql(colour: str) -> str:
    rating_text = f"(game ->> '$.{colour}.rating')"
    return rf"""CASE json_type(game -> '$.{colour}.rating')
        WHEN 'BOOLEAN' THEN ({rating_text} = 'true')::BIGINT
        WHEN 'VARCHAR' THEN try_cast(regexp_extract({rating_text}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
        ELSE try_cast(trunc(try_cast({rating_text} AS DOUBLE)) AS BIGINT) END"""


GAME_FIELDS = f"""
    game ->> 'uuid' AS uuid, game ->> 'url' AS game_url, game ->> 'rules' AS rules,
    game ->> 'time_class' AS time_class, (game ->> 'rated')::BOOLEAN AS rated,
    game ->> '$.white.username' AS white_username, game ->> '$.black.username' AS black_username,
    {_rating_sql("white")} AS white_rating, {_rating_sql("black")} AS black_rating,
    game ->> '$.white.result' AS white_result, game ->> '$.black.result' AS black_result"""

_STORED_CTE = f"""
stored AS MATERIALIZED (
    SELECT file_name[:-6] AS url_key, 'stored' AS origin, body
    FROM stored_responses WHERE ends_with(file_name, '.json') AND {_IS_VALID})"""

FETCHED_CTE = f"""
fetched AS MATERIALIZED (
    SELECT url, {_url_key_sql("url")} AS url_key, 'fetched' AS origin, body
    FROM fetch_attempts WHERE http_status = 200 AND {_IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, attempt_id) = 1)"""

_MERGED_STORE_CTES = f"""{_STORED_CTE}, {FETCHED_CTE},
store AS (FROM stored UNION ALL SELECT url_key, origin, body FROM fetched ANTI JOIN stored USING (url_key))"""

_TRAVERSAL_CTES = f"""
tournament_urls AS (SELECT event_pos, event, '{TOURNAMENT_URL}' || slug AS url FROM tournaments),
round_urls AS (
    SELECT event_pos, round_pos, event, {trailing_number_sql("round_url")} AS round_number, round_url
    FROM (SELECT event_pos, event, {items("rounds", "VARCHAR", "round_url", "round_pos")}
          FROM tournament_urls JOIN store ON url_key = {_url_key_sql("url")})),
group_urls AS (
    SELECT event_pos, round_pos, group_pos, event, round_number,
           {trailing_number_sql("group_url")} AS group_number, group_url
    FROM (SELECT round_urls.*, {items("groups", "VARCHAR", "group_url", "group_pos")}
          FROM round_urls JOIN store ON url_key = {_url_key_sql("round_url")})),
group_documents AS (FROM group_urls JOIN store ON url_key = {_url_key_sql("group_url")}),
flat AS (
    SELECT event_pos, round_pos, group_pos, game_pos, event, round_number, group_number, {GAME_FIELDS}
    FROM (SELECT * EXCLUDE (body), {items("games", "JSON", "game", "game_pos")} FROM group_documents)),
mentions AS (SELECT event, {items("fair_play_removals", "VARCHAR", "username", "pos")} FROM group_documents)"""

_STORED_TRAVERSAL_CTES = f"{_STORED_CTE}, store AS (FROM stored), {_TRAVERSAL_CTES}"

_WITH_NEEDED = f"""
WITH {_STORED_TRAVERSAL_CTES},
needed AS (
    SELECT url, doc_level,
           CASE WHEN {_url_key_sql("url")} IN (SELECT url_key FROM store) THEN 'valid'
                WHEN {_url_key_sql("url")} || '.json' IN (SELECT file_name FROM stored_responses) THEN 'corrupt'
                ELSE 'absent' END AS store_state
    FROM (SELECT url, 'tournament' AS doc_level FROM tournament_urls
          UNION SELECT round_url, 'round' FROM round_urls
          UNION SELECT group_url, 'group' FROM group_urls))"""

_WITH_MISSING = f"""{_WITH_NEEDED}, {FETCHED_CTE},
last_tries AS (
    FROM fetch_attempts
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt_id DESC) = 1),
missing AS (
    SELECT *, (SELECT count(DISTINCT attempt_id) FROM fetch_attempts a WHERE a.url = needed.url) AS n_attempts,
           CASE WHEN attempt_id IS NULL THEN 'untried'
                WHEN url IN (SELECT url FROM fetched) THEN 'fetched'
                WHEN http_status IN (404, 410) THEN 'gone'
                WHEN http_status IS NULL OR http_status IN (200, 429) OR http_status >= 500 THEN 'retry'
                ELSE 'refused' END AS fetch_state
    FROM needed LEFT JOIN last_tries USING (url)
    WHERE store_state != 'valid')"""


def _mined_dataset_sql(traversal_ctes: str, removals: str = "mentions") -> str:
    seq_expr = "row_number() OVER (ORDER BY event_pos, round_pos, group_pos, game_pos)"
    input_ctes = f"{traversal_ctes}, records AS (SELECT *, {seq_expr} AS seq FROM flat), removals AS (FROM {removals})"
    return f"{build_games_with_clause(input_ctes)} SELECT * EXCLUDE (seq) FROM dataset"


MINED_DATASET = _mined_dataset_sql(_STORED_TRAVERSAL_CTES)
RESUMED_DATASET = _mined_dataset_sql(f"{_MERGED_STORE_CTES}, {_TRAVERSAL_CTES}")
MINED_CSV_OF_ALL_ACCOUNTS = f"""
SELECT * REPLACE (nullif(event, '') AS event, nullif(game_url, '') AS game_url)
FROM ({_mined_dataset_sql(_STORED_TRAVERSAL_CTES, "mentions WHERE false")})"""

ROUNDS = f"WITH {_STORED_TRAVERSAL_CTES} FROM round_urls"
GROUPS = f"WITH {_STORED_TRAVERSAL_CTES} FROM group_urls"
FLAT_GAMES = f"WITH {_STORED_TRAVERSAL_CTES} FROM flat"
NEEDED_DOCUMENTS = f"{_WITH_NEEDED} FROM needed"
MISSING_DOCUMENTS = f"{_WITH_MISSING} SELECT url, doc_level, store_state, n_attempts, fetch_state FROM missing"
MERGED_STORE = f"WITH {_MERGED_STORE_CTES} SELECT url_key, origin, sha256(body) AS body_sha256 FROM store"

REFETCH_SCHEDULE = f"""{_WITH_MISSING},
waits AS (
    SELECT *, CASE WHEN regexp_full_match(trim(retry_after), '[0-9]+([.][0-9]+)?') THEN retry_after::DOUBLE
                   ELSE pow(2, attempt) END AS seconds
    FROM missing WHERE fetch_state IN ('untried', 'retry'))
SELECT url, doc_level, n_attempts,
       greatest(coalesce(try_strptime(trim(retry_after), '%a, %d %b %Y %H:%M:%S GMT'),
                         fetched_at + to_seconds(seconds)),
                fetched_at) AS not_before,
       coalesce(attempt >= 5, false) AS retries_exhausted
FROM waits"""

REMOVED_ACCOUNTS = f"""WITH {_STORED_TRAVERSAL_CTES}
SELECT lower(username) AS username, count(DISTINCT event) AS n_events, min(event) AS first_event
FROM mentions GROUP BY 1"""

ROSTERS = f"""WITH {_STORED_TRAVERSAL_CTES},
lists AS (
    SELECT DISTINCT url_key, lower(entry ->> 'username') AS player
    FROM (SELECT url_key, {items("players", "JSON", "entry", "pos")} FROM store) WHERE player != ''),
sides AS (
    FROM (SELECT event_pos, round_pos, lower(unnest([white_username, black_username])) AS player FROM flat)
    WHERE player != ''),
rosters AS (
    SELECT r.event_pos, round_pos, player
    FROM round_urls r JOIN tournament_urls t USING (event_pos) JOIN lists
      ON url_key = if({_url_key_sql("round_url")} IN (SELECT url_key FROM lists), {_url_key_sql("round_url")}, {_url_key_sql("t.url")})),
fates AS (
    SELECT *, (SELECT min(round_pos) FROM sides s
               WHERE s.event_pos = r.event_pos AND s.player = r.player AND s.round_pos >= r.round_pos) AS next_game
    FROM rosters r),
counts AS (
    SELECT event_pos, round_pos, 'game' AS kind FROM flat
    UNION ALL SELECT event_pos, round_pos, 'gap' FROM group_urls ANTI JOIN store ON url_key = {_url_key_sql("group_url")}
    UNION ALL SELECT event_pos, round_pos, 'gap' FROM round_urls ANTI JOIN store ON url_key = {_url_key_sql("round_url")}
    UNION ALL SELECT event_pos, round_pos, 'unlisted' FROM (FROM sides EXCEPT FROM rosters)
    UNION ALL SELECT event_pos, round_pos,
        CASE WHEN next_game = round_pos THEN 'paired' WHEN next_game > round_pos THEN 'skipped' ELSE 'withdrawn' END
    FROM fates)
SELECT event_pos, round_pos, event, round_number, count(*) FILTER (kind = 'gap') = 0 AS documents_valid,
       count(*) FILTER (kind = 'game') AS n_games,
       count(*) FILTER (kind IN ('paired', 'skipped', 'withdrawn')) AS n_roster,
       count(*) FILTER (kind = 'paired') AS n_paired, count(*) FILTER (kind = 'skipped') AS n_skipped,
       count(*) FILTER (kind = 'withdrawn') AS n_withdrawn, count(*) FILTER (kind = 'unlisted') AS n_unlisted
FROM round_urls LEFT JOIN counts USING (event_pos, round_pos)
GROUP BY ALL"""

DOCUMENT_KINDS = f"""WITH {_STORED_CTE},
lists AS (
    SELECT *, CASE WHEN json_type(body, 'games') = 'ARRAY' THEN 'games'
                   WHEN json_type(body, 'groups') = 'ARRAY' THEN 'groups'
                   WHEN json_type(body, 'rounds') = 'ARRAY' THEN 'rounds' END AS member
    FROM stored)
SELECT url_key,
       CASE member WHEN 'games' THEN 'group' WHEN 'groups' THEN 'round' WHEN 'rounds' THEN 'tournament'
                   ELSE 'other' END AS kind,
       json_array_length(body, member)::BIGINT AS n_entries
FROM lists"""

GAME_FIELD_PROFILE = f"""WITH {_STORED_CTE},
games AS (SELECT {items("games", "JSON", "game", "pos")} FROM stored),
members AS (SELECT key AS field, value FROM games, json_each(game)),
fields AS (
    FROM members
    UNION ALL
    SELECT field || '.' || child.key, child.value
    FROM (FROM members WHERE json_type(value) = 'OBJECT') parent, json_each(parent.value) child)
SELECT field,
       CASE WHEN json_type(value) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type,
       count(*) AS n_games, count(*) / (SELECT count(*) FROM games) AS share
FROM fields GROUP BY 1, 2"""

_VERIFIED_INPUTS = f"""{_MERGED_STORE_CTES}, {_TRAVERSAL_CTES},
reached AS (
    SELECT event_pos, url, false AS may_be_gone FROM tournament_urls
    UNION SELECT event_pos, round_url, true FROM round_urls
    UNION SELECT event_pos, group_url, true FROM group_urls),
last_tries AS (SELECT url, last(http_status ORDER BY fetched_at, attempt_id) AS status FROM fetch_attempts GROUP BY 1),
gaps AS (
    SELECT event_pos, url, bool_and(coalesce(may_be_gone AND status IN (404, 410), false)) AS is_gone
    FROM (FROM reached ANTI JOIN store ON url_key = {_url_key_sql("url")}) LEFT JOIN last_tries USING (url) GROUP BY ALL),
blocked AS (SELECT event_pos FROM gaps WHERE NOT is_gone),
records AS (
    SELECT *, row_number() OVER (ORDER BY event_pos, round_pos, group_pos, game_pos) AS seq
    FROM flat ANTI JOIN blocked USING (event_pos)),
removals AS (
    SELECT {items("fair_play_removals", "VARCHAR", "username", "pos")}
    FROM group_documents ANTI JOIN blocked USING (event_pos))"""

VERIFIED_EVENTS = f"""{build_games_with_clause(_VERIFIED_INPUTS)}
SELECT event_pos, event, if(event_pos IN (FROM blocked), 'blocked', 'mined') AS status,
       (SELECT count(*) FROM gaps WHERE event_pos = t.event_pos AND is_gone) AS n_gone,
       (SELECT count(*) FROM gaps WHERE event_pos = t.event_pos AND NOT is_gone) AS n_failed,
       (SELECT count(*) FROM judged WHERE event_pos = t.event_pos) AS n_games,
       (SELECT count(*) FROM judged WHERE event_pos = t.event_pos AND verdict = 'kept') AS n_kept,
       (SELECT count(*) FROM accounts) AS n_removed_accounts
FROM tournaments t"""

CHANGED_ENTRIES = f"""WITH {_STORED_CTE},
versions AS (
    SELECT url, unnest(['stored', 'newer']) AS version, unnest([old_body, new_body]) AS body
    FROM (SELECT url, stored.body AS old_body, answers.body AS new_body
          FROM (FROM fetch_attempts WHERE http_status = 200 AND {_IS_VALID}) answers
          JOIN stored ON url_key = {_url_key_sql("url")}
          JOIN stored_responses ON file_name = url_key || '.json' AND fetched_at > modified_at
          QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt_id DESC) = 1)),
games AS (
    SELECT url, version, pos, {GAME_FIELDS}
    FROM (SELECT url, version, {items("games", "JSON", "game", "pos")} FROM versions)),
listed AS (
    SELECT url, version, 'game' AS entry_kind, coalesce(nullif(uuid, ''), nullif(game_url, '')) AS entry, pos,
           json_array(uuid, game_url, rules, time_class, rated, white_username, black_username,
                      white_rating, black_rating, white_result, black_result)::VARCHAR AS content
    FROM games
    UNION ALL SELECT url, version, 'round', {items("rounds", "VARCHAR", "entry", "pos")}, '' FROM versions
    UNION ALL SELECT url, version, 'group', {items("groups", "VARCHAR", "entry", "pos")}, '' FROM versions
    UNION ALL SELECT url, version, 'removal', lower(entry), pos, ''
    FROM (SELECT url, version, {items("fair_play_removals", "VARCHAR", "entry", "pos")} FROM versions)),
compared AS (
    SELECT url, entry_kind, entry, arg_min(content, pos) FILTER (version = 'stored') AS before,
           arg_min(content, pos) FILTER (version = 'newer') AS after
    FROM listed WHERE entry IS NOT NULL GROUP BY ALL)
SELECT url, entry_kind, entry,
       CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'dropped'
            WHEN before != after THEN 'altered' ELSE 'unchanged' END AS entry_change
FROM compared"""
