SELECT prefix,
       row_number() OVER (PARTITION BY prefix ORDER BY modified_at DESC NULLS LAST, object_key)::INT
           AS place,
       object_key, size_bytes, modified_at
FROM store_objects
JOIN unnest(['raw', 'raw/headhunter', 'raw/telegram', 'processed', 'reports', 'logs']) t(prefix)
  ON starts_with(object_key, prefix || '/')
QUALIFY place <= 10
