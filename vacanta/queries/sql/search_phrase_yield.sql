-- batch: search_hits
-- uses: role_categories
WITH phrases AS (
    SELECT phrase, count(DISTINCT search_id) AS searches FROM search_pages GROUP BY phrase
), judged AS (
    SELECT *, count(DISTINCT phrase) OVER (PARTITION BY vacancy_id) = 1 AS is_exclusive
    FROM batch JOIN role_categories USING (seq)
)
SELECT phrase, searches,
       count(vacancy_id) AS hits,
       count(DISTINCT vacancy_id) AS vacancies,
       count(DISTINCT vacancy_id) FILTER (is_exclusive) AS exclusive_vacancies,
       count(DISTINCT vacancy_id) FILTER (role_category <> 'Other') AS data_vacancies
FROM phrases LEFT JOIN judged USING (phrase)
GROUP BY phrase, searches
