-- uses: labelled_jobs
SELECT date_trunc('week', published_on)::DATE AS week_start, role_category,
       count(*) AS jobs,
       count(*) FILTER (remote_type = 'remote') AS remote_jobs,
       count(*) FILTER (remote_type = 'hybrid') AS hybrid_jobs,
       count(*) FILTER (remote_type = 'on-site') AS onsite_jobs,
       count(*) FILTER (remote_type NOT IN ('remote', 'hybrid', 'on-site')) AS unknown_jobs,
       remote_jobs / nullif(jobs - unknown_jobs, 0) AS remote_share
FROM labelled_jobs
WHERE published_on IS NOT NULL
GROUP BY week_start, role_category
