-- The jobs after loading the staged batches, in the shape of raw postings, to be labelled again.
-- uses: load_warehouse
SELECT row_number() OVER (ORDER BY fingerprint) AS seq, *, '' AS description FROM load_warehouse
