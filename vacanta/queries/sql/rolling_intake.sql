-- uses: job_facts
WITH days AS (
    SELECT source,
           unnest(generate_series(min(collected_on), (SELECT max(collected_on) FROM job_facts),
                                  INTERVAL 1 DAY))::DATE AS collected_date
    FROM job_facts
    GROUP BY source
)
SELECT source, collected_date,
       count(*) FILTER (collected_on = collected_date) AS jobs,
       count(*) FILTER (collected_on > collected_date - 7) AS jobs_7d,
       count(*) AS jobs_total
FROM days JOIN job_facts USING (source)
WHERE collected_on <= collected_date
GROUP BY source, collected_date
