SELECT object_key, size_bytes,
       ((epoch_us(as_of) - epoch_us(modified_at)) // 86400000000)::INT AS age_days,
       CASE WHEN age_days >= 365 THEN 'expire' WHEN age_days >= 30 THEN 'cold' ELSE 'keep' END
           AS verdict
FROM (SELECT *, max(modified_at) OVER () AS as_of FROM store_objects)
WHERE starts_with(object_key, 'logs/')
