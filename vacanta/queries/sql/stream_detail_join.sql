WITH listings AS (
    SELECT DISTINCT search_id, page, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END AS items
    FROM search_pages
    WHERE status = 200
), found AS (
    SELECT search_id, page, (generate_subscripts(items, 1) - 1)::INT AS item_no, fetched_at,
           unnest(items) ->> '$.id' AS vacancy_id
    FROM listings
)
SELECT search_id, page, item_no, found.vacancy_id, fetch_id,
       coalesce([skill.name FOR skill IN key_skills], []) AS skills
FROM found
LEFT JOIN vacancy_details d
       ON d.vacancy_id = found.vacancy_id AND status = 200
      AND abs(epoch_us(d.fetched_at) - epoch_us(found.fetched_at)) <= 7200000000
WHERE found.vacancy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id, page, item_no ORDER BY fetch_id DESC) = 1
