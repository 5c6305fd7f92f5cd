-- uses: labelled_jobs
SELECT role_category, seniority, location,
       count(*) AS jobs,
       count(salary) AS salaries,
       salaries / jobs AS disclosed_share,
       quantile_cont(salary, 0.10) AS p10_usd,
       quantile_cont(salary, 0.25) AS p25_usd,
       quantile_cont(salary, 0.50) AS p50_usd,
       quantile_cont(salary, 0.75) AS p75_usd,
       quantile_cont(salary, 0.90) AS p90_usd
FROM labelled_jobs
GROUP BY role_category, seniority, location
