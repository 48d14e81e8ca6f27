"""DuckDB equivalents of the queries in `pregame.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES_SQL = f"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)"""

FILTER_ORDERS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
kinds AS (SELECT part, fails, quality, toxic, count(*) AS n FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
fates AS (
    SELECT *, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') = fails AS arrives
    FROM kinds, steps),
counts AS (
    SELECT part, filter_order, step,
           sum(if(arrives AND NOT fails_here, n, 0))::BIGINT AS kept,
           sum(if(arrives AND fails_here, n, 0))::BIGINT AS removed,
           sum(if(NOT arrives AND fails_here, n, 0))::BIGINT AS redundant,
           sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(arrives AND fails_here AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(if(arrives AND fails_here AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts"""
