-- uses: search_items
SELECT search_id, page, item_no, run_date, phrase, item ->> '$.id' AS vacancy_id,
       item ->> '$.name' AS title, item ->> '$.employer.name' AS company
FROM search_items
