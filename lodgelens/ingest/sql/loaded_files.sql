-- The first delivery with any content of each file, cut into its header and records.
SELECT delivery_id, file_name, kind, content, regexp_extract_all(content, '(?:[^"\n]|"[^"]*")+') AS lines
FROM feed_files
WHERE content <> ''
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY file_name)
