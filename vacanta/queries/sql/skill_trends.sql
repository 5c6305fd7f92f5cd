-- uses: skill_mentions
WITH months AS (
    SELECT date_trunc('month', published_on)::DATE AS month_start, count(*) AS month_jobs
    FROM job_facts
    GROUP BY ALL
), demand AS (
    SELECT skill, date_trunc('month', published_on)::DATE AS month_start, count(*) AS mentions
    FROM skill_mentions
    GROUP BY ALL
)
SELECT skill, month_start,
       coalesce(mentions, 0) AS jobs,
       jobs / month_jobs AS share,
       lag(share) OVER (PARTITION BY skill ORDER BY month_start) AS previous_share,
       share / nullif(previous_share, 0) AS growth
FROM (SELECT skill, min(month_start) AS since FROM demand GROUP BY skill)
JOIN months ON month_start >= since
LEFT JOIN demand USING (skill, month_start)
