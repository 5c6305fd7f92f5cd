-- Every item of the pages that each search read, as JSON.
WITH documents AS (
    SELECT DISTINCT search_id, page, run_date, phrase, fetched_at,
           CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM search_pages
    WHERE page >= 0
), good AS (
    SELECT *, page >= coalesce(try_cast(document ->> 'pages' AS DOUBLE), 1) - 1 AS is_last
    FROM documents
    WHERE json_type(document) = 'OBJECT' AND json_array_length(document -> 'items') > 0
), reached AS (
    SELECT *, json_extract(document, '$.items[*]') AS items
    FROM good
    WINDOW earlier AS (
        PARTITION BY search_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) FILTER (NOT is_last) OVER earlier = page
)
SELECT search_id, page, (generate_subscripts(items, 1) - 1)::INT AS item_no, run_date, phrase,
       fetched_at, unnest(items) AS item
FROM reached
