SELECT object_id, id, document, archived_at FROM archived_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY archived_at, object_id) = 1
