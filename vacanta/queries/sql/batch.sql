-- The raw postings that the steps of the transform work on, unless a statement names others.
SELECT * FROM raw_postings
