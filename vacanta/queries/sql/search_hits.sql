-- The found items that have an id, in the shape of raw postings.
-- uses: search_page_items
SELECT row_number() OVER (ORDER BY search_id, page, item_no) AS seq, *,
       '' AS location, '' AS description
FROM search_page_items
WHERE vacancy_id IS NOT NULL
