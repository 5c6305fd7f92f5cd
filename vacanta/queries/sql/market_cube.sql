-- uses: labelled_jobs
SELECT grouping(j.role_category, j.seniority, j.remote_type)::INT AS rolled_up,
       coalesce(j.role_category, '(all)') AS role_category,
       coalesce(j.seniority, '(all)') AS seniority,
       coalesce(j.remote_type, '(all)') AS remote_type,
       count(*) AS jobs,
       count(DISTINCT company) AS employers,
       count(salary) AS salaries,
       median(salary) AS median_usd
FROM labelled_jobs j
GROUP BY CUBE (j.role_category, j.seniority, j.remote_type)
HAVING count(*) > 0
