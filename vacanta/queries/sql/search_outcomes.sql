-- uses: search_items
WITH landed AS (
    SELECT DISTINCT * FROM search_pages WHERE page >= 0
), searches AS (
    SELECT search_id, min(run_date) AS run_date, count(*) AS pages_landed,
           count(was_read) AS pages_read
    FROM landed
    LEFT JOIN (SELECT DISTINCT search_id, page, true AS was_read FROM search_items)
        USING (search_id, page)
    GROUP BY search_id
)
SELECT s.run_date,
       CASE WHEN previous.page + 1 >= coalesce(try((previous.body ->> 'pages')::DOUBLE), 1)
            THEN 'complete'
            WHEN unread.page IS NULL THEN 'missing'
            WHEN unread.status IS DISTINCT FROM 200 THEN 'failed'
            WHEN try(json_type(unread.body)) = 'OBJECT' THEN 'empty'
            ELSE 'malformed' END AS stop,
       count(*) AS searches,
       sum(pages_read)::BIGINT AS pages_read,
       sum(pages_landed - pages_read)::BIGINT AS pages_unread
FROM searches s
LEFT JOIN landed previous ON previous.search_id = s.search_id AND previous.page = pages_read - 1
LEFT JOIN landed unread ON unread.search_id = s.search_id AND unread.page = pages_read
GROUP BY s.run_date, stop
