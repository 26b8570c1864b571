SELECT file_name, arg_min(a.kind, a.delivery_id) AS kind, any_value(l.delivery_id) AS loaded_delivery_id,
    count(*) AS attempts,
    count(*) FILTER (l.delivery_id IS NULL OR a.delivery_id < l.delivery_id) AS failed,
    count(*) FILTER (a.delivery_id > l.delivery_id) AS skipped,
    coalesce(any_value(strlen(l.content)), 0) AS content_bytes,
    coalesce(any_value(len(l.lines) - 1), 0) AS records
FROM feed_files a
LEFT JOIN loaded_files l USING (file_name)
GROUP BY file_name
