-- uses: labelled_jobs
SELECT role_category, seniority,
       row_number() OVER (PARTITION BY role_category, seniority ORDER BY count(*) DESC, skill)::INT
           AS place,
       skill, count(*) AS jobs, jobs / group_jobs AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY role_category, seniority) AS group_jobs,
           unnest(skill_set) AS skill
    FROM labelled_jobs
)
GROUP BY role_category, seniority, skill, group_jobs
QUALIFY place <= 10
