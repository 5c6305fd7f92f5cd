-- uses: first_sightings, clean_posting_text
WITH states AS (
    SELECT external_id, run_date,
           struct_pack(c.title, c.company, salary_from, salary_to, salary_currency) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY external_id ORDER BY run_date)
               AS is_new
    FROM first_sightings JOIN clean_posting_text c USING (seq)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY external_id ORDER BY run_date)::INT AS version_no
    FROM states
)
SELECT external_id, version_no, unnest(state),
       min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY external_id ORDER BY version_no) AS valid_to,
       count(*) AS days_seen
FROM numbered
GROUP BY external_id, version_no, state
