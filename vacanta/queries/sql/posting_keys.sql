-- Every posting's cleaned names, with the keys that are made of them.
-- uses: clean_posting_text
SELECT seq, run_date, source, external_id, c.title, c.company,
       lower(coalesce(c.title, '') || '|' || coalesce(c.company, '')) AS duplicate_key,
       coalesce(c.title <> '' AND c.company <> '', false) AS is_named,
       sha256(external_id || '|' || coalesce(c.title, 'None') || '|'
              || coalesce(c.company, 'None'))[:16] AS fingerprint
FROM batch JOIN clean_posting_text c USING (seq)
