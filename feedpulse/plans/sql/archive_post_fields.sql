SELECT object_id, id, archived_at,
    json_extract_string(document, '$.title') AS title,
    lower(json_extract_string(document, '$.over_18')) = 'true' AS over_18,
    lower(json_extract_string(document, '$.is_original_content')) = 'true' AS is_original_content,
    json_extract_string(document, '$.author') AS author,
    json_extract_string(document, '$.domain') AS domain,
    CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(document, '$.created_utc')) AS DOUBLE))
         THEN TRY_CAST(trim(json_extract_string(document, '$.created_utc')) AS DOUBLE) END AS created_utc,
    CASE WHEN regexp_full_match(trim(json_extract_string(document, '$.subreddit_subscribers')), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(json_extract_string(document, '$.subreddit_subscribers')) AS BIGINT)
         WHEN isfinite(TRY_CAST(trim(json_extract_string(document, '$.subreddit_subscribers')) AS DOUBLE))
         THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(document, '$.subreddit_subscribers')) AS DOUBLE)) AS BIGINT)
    END AS subreddit_subscribers
FROM archived_posts
