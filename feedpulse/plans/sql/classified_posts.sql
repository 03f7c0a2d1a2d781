-- Shared prefix: classify every message, type the post fields, keep first copies.
WITH valid AS (
    SELECT seq, ingest_ts, feed, value,
        CASE WHEN json_valid(value) THEN value END AS j
    FROM feed_messages
),
objects AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM valid
),
classified AS (
    SELECT seq, ingest_ts, feed, value,
        CASE
            WHEN o IS NULL THEN 'malformed'
            WHEN coalesce(json_exists(o, '$.message') AND json_exists(o, '$.error')
                 AND json_type(o, '$.error') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                 AND TRY_CAST(json_extract_string(o, '$.error') AS DOUBLE) IN (403, 429), false) THEN 'api_error'
            WHEN coalesce(json_type(o, '$.data.children[0].data') = 'OBJECT'
                 AND json_type(o, '$.data.children[0].data.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'), false)
                THEN 'ok'
            ELSE 'no_post'
        END AS status
    FROM objects
),
raw_posts AS (
    SELECT seq, ingest_ts, feed, json_extract(value, '$.data.children[0].data') AS p
    FROM classified WHERE status = 'ok'
),
typed AS (
    SELECT seq, ingest_ts, feed, p,
        json_type(p, '$.title') AS t_title, json_type(p, '$.author') AS t_author,
        json_type(p, '$.domain') AS t_domain, json_type(p, '$.over_18') AS t_adult,
        json_type(p, '$.is_original_content') AS t_oc, json_type(p, '$.created_utc') AS t_created,
        json_type(p, '$.subreddit_subscribers') AS t_subs
    FROM raw_posts
),
posts AS (
    SELECT seq, ingest_ts, feed,
        json_extract_string(p, '$.id') AS id,
        CASE WHEN t_title IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(p, '$.title') END AS title,
        CASE WHEN t_adult = 'BOOLEAN' THEN json_extract_string(p, '$.over_18') = 'true'
             WHEN t_adult = 'VARCHAR' THEN lower(json_extract_string(p, '$.over_18')) = 'true'
             WHEN t_adult IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false END AS over_18,
        CASE WHEN t_oc = 'BOOLEAN' THEN json_extract_string(p, '$.is_original_content') = 'true'
             WHEN t_oc = 'VARCHAR' THEN lower(json_extract_string(p, '$.is_original_content')) = 'true'
             WHEN t_oc IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false END AS is_original_content,
        CASE WHEN t_author IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(p, '$.author') END AS author,
        CASE WHEN t_domain IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(p, '$.domain') END AS domain,
        CASE WHEN t_created IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  AND isfinite(TRY_CAST(trim(json_extract_string(p, '$.created_utc')) AS DOUBLE))
             THEN TRY_CAST(trim(json_extract_string(p, '$.created_utc')) AS DOUBLE) END AS created_utc,
        CASE WHEN t_subs IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN
            CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.subreddit_subscribers')), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(json_extract_string(p, '$.subreddit_subscribers')) AS BIGINT)
                 WHEN isfinite(TRY_CAST(trim(json_extract_string(p, '$.subreddit_subscribers')) AS DOUBLE))
                 THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(p, '$.subreddit_subscribers')) AS DOUBLE)) AS BIGINT)
            END END AS subreddit_subscribers
    FROM typed
),
first_posts AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts, seq) = 1
),
windowed AS (
    SELECT *, {{group}} AS grp, {{start}} AS window_start FROM first_posts WHERE {{filter}}
),
tokens AS (
    SELECT grp, window_start, id, unnest(
        CASE WHEN title IS NULL THEN NULL
             WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' AND title <> '' THEN []::VARCHAR[]
             ELSE string_split_regex(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
        END) AS word
    FROM windowed
),
word_counts AS (
    SELECT grp, window_start, word, count(*) AS n FROM tokens GROUP BY ALL
),
top_word AS (
    SELECT grp, window_start, word AS most_popular_word_in_title FROM word_counts
    QUALIFY row_number() OVER (PARTITION BY grp, window_start ORDER BY n DESC, word) = 1
),
top_author AS (
    SELECT grp, window_start, author AS most_frequent_author FROM (
        SELECT grp, window_start, author, count(*) AS n FROM windowed WHERE author IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY grp, window_start ORDER BY n DESC, author) = 1
),
top_domain AS (
    SELECT grp, window_start, domain AS most_frequent_domain FROM (
        SELECT grp, window_start, domain, count(*) AS n FROM windowed WHERE domain IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY grp, window_start ORDER BY n DESC, domain) = 1
),
newest AS (
    SELECT grp, window_start, created_utc AS t,
        row_number() OVER (PARTITION BY grp, window_start ORDER BY created_utc DESC) AS rn
    FROM windowed WHERE created_utc > 0
),
gap AS (
    SELECT grp, window_start, CAST(floor((max(t) - min(t)) / 60) AS BIGINT) AS minutes_since_last_post
    FROM newest WHERE rn <= 2 GROUP BY grp, window_start HAVING count(*) = 2
),
flags AS (
    SELECT grp, window_start, count(*) AS n_posts,
        count_if(coalesce(over_18, false))::DOUBLE / count(*) * 100 AS percentage_18plus,
        count_if(coalesce(is_original_content, false))::DOUBLE / count(*) * 100 AS percentage_original_content,
        coalesce(max(subreddit_subscribers) - min(subreddit_subscribers), 0) AS subscribers_since_last_stream
    FROM windowed GROUP BY grp, window_start
),
wide AS (
    SELECT f.grp AS feed, f.window_start, f.window_start + INTERVAL {{seconds}} SECOND AS window_end, f.n_posts,
        w.most_popular_word_in_title, f.percentage_18plus, f.percentage_original_content,
        a.most_frequent_author, d.most_frequent_domain,
        coalesce(g.minutes_since_last_post, 0) AS minutes_since_last_post,
        f.subscribers_since_last_stream
    FROM flags f
    LEFT JOIN top_word w USING (grp, window_start)
    LEFT JOIN top_author a USING (grp, window_start)
    LEFT JOIN top_domain d USING (grp, window_start)
    LEFT JOIN gap g USING (grp, window_start)
)
