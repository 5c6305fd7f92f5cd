-- uses: labelled_jobs
WITH hirers AS (
    SELECT location, date_trunc('quarter', published_on)::DATE AS quarter_start,
           lower(company) AS employer, count(DISTINCT external_id) AS postings
    FROM labelled_jobs
    WHERE published_on IS NOT NULL AND company <> ''
    GROUP BY ALL
)
SELECT location, quarter_start, (row_number() OVER ranked)::INT AS place, employer, postings,
       postings / sum(postings) OVER market AS share,
       sum(postings) OVER ranked / sum(postings) OVER market AS running_share
FROM hirers
WINDOW market AS (PARTITION BY location, quarter_start),
       ranked AS (PARTITION BY location, quarter_start ORDER BY postings DESC, employer)
QUALIFY place <= 10
