-- uses: role_categories
WITH titles AS (
    SELECT regexp_extract_all(lower(title), '[\pL\pN]+') AS words
    FROM raw_postings JOIN role_categories USING (seq)
    WHERE role_category = 'Other' AND title IS NOT NULL
), terms AS (
    SELECT unnest(list_distinct(
               words || [words[place] || ' ' || words[place + 1] FOR place IN range(1, len(words))]
           )) AS term
    FROM titles
)
SELECT term, count(*) AS estimated_rows
FROM terms
GROUP BY term
HAVING 100 * count(*) >= (SELECT count(*) FROM titles)
