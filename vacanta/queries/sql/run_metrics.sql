-- uses: duplicate_audit
WITH novel AS (
    SELECT seq, true AS is_inserted
    FROM duplicate_audit
    JOIN posting_keys USING (seq, run_date)
    ANTI JOIN warehouse_jobs USING (fingerprint)
    WHERE outcome = 'kept'
    QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY run_date) = 1
)
SELECT run_date,
       count(*) AS raw_rows,
       count(*) FILTER (collector = 'headhunter') AS board_rows,
       count(*) FILTER (collector = 'telegram') AS channel_rows,
       count(*) FILTER (outcome = 'rejected') AS rejected_rows,
       count(*) FILTER (outcome = 'same_id') AS same_id_rows,
       count(*) FILTER (outcome = 'same_title') AS same_title_rows,
       count(*) FILTER (outcome = 'kept') AS clean_rows,
       count(is_inserted) AS inserted_rows
FROM raw_postings JOIN duplicate_audit USING (seq, run_date) LEFT JOIN novel USING (seq)
GROUP BY run_date
