, fetched AS (
    SELECT DISTINCT id, seq, ingest_ts, title, author, domain, over_18::VARCHAR AS over_18, is_original_content::VARCHAR AS is_original_content
    FROM posts
), fields AS (
    SELECT id, seq, ingest_ts, unnest(['title', 'author', 'domain', 'over_18', 'is_original_content']) AS field,
           unnest([title, author, domain, over_18, is_original_content]) AS new_value
    FROM fetched
), compared AS (
    SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS place FROM fields
    WINDOW w AS (PARTITION BY id, field ORDER BY ingest_ts, seq)
)
SELECT id, seq, ingest_ts AS changed_at, field, old_value, new_value FROM compared
WHERE place > 1 AND old_value IS DISTINCT FROM new_value
