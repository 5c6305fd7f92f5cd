-- uses: posting_keys
WITH RECURSIVE passed AS (
    SELECT seq, run_date, external_id, fingerprint
    FROM posting_keys
    WHERE external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY run_date, seq) = 1
    UNION ALL
    SELECT later.seq, later.run_date, later.external_id, fingerprint
    FROM passed JOIN posting_keys later USING (fingerprint)
    WHERE later.run_date > passed.run_date + 7
    QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY later.run_date, later.seq) = 1
)
SELECT * FROM passed
