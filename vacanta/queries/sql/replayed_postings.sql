-- The whole archive as a single run on its last day, numbered by collector, day and ingest.
SELECT seq AS archived_seq,
       * REPLACE (row_number() OVER (ORDER BY collector, run_date, seq) AS seq,
                  max(run_date) OVER () AS run_date)
FROM raw_postings
