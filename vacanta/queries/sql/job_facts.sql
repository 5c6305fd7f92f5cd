-- The stored jobs with their UTC days, usable salary and set of skills.
SELECT *,
       timezone('UTC', published_at)::DATE AS published_on,
       timezone('UTC', collected_at)::DATE AS collected_on,
       CASE WHEN isfinite(salary_usd_mid) AND salary_usd_mid > 0 THEN salary_usd_mid END AS salary,
       list_sort(list_distinct(coalesce(skills, []))) AS skill_set
FROM warehouse_jobs
