SELECT window_start, metric, count(*) AS n_documents,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_min(value, (-epoch_us(written_at), object_id)) AS latest_value
FROM stored_metrics WHERE window_start IS NOT NULL
GROUP BY window_start, metric HAVING count(*) > 1
