SELECT seq, id,
    CASE WHEN title IS NULL THEN NULL
         WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' AND title <> '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
    END AS tokens
FROM posts
