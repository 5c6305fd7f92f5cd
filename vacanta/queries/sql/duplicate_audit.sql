-- uses: posting_keys
WITH usable AS (
    SELECT *, min(seq) OVER (PARTITION BY run_date, external_id) AS first_seq
    FROM posting_keys
    WHERE external_id IS NOT NULL AND source IS NOT NULL
), firsts AS (
    SELECT first_seq, min(seq) OVER (PARTITION BY run_date, duplicate_key) AS kept_seq
    FROM usable
    WHERE seq = first_seq
)
SELECT seq, batch.run_date,
       CASE WHEN kept_seq IS NULL THEN 'rejected'
            WHEN seq > first_seq THEN 'same_id'
            WHEN seq > kept_seq THEN 'same_title'
            ELSE 'kept' END AS outcome,
       kept_seq
FROM batch LEFT JOIN usable USING (seq) LEFT JOIN firsts USING (first_seq)
