-- uses: skill_links
WITH demand AS (SELECT skill, count(*) AS jobs FROM skill_mentions GROUP BY skill)
SELECT a.skill AS skill_a, b.skill AS skill_b, weight AS jobs_both,
       a.jobs AS jobs_a, b.jobs AS jobs_b,
       weight * (SELECT count(DISTINCT job_id) FROM skill_mentions) / (a.jobs * b.jobs) AS lift,
       weight / (a.jobs + b.jobs - weight) AS overlap
FROM skill_links l
JOIN demand a ON a.skill = l.skill
JOIN demand b ON b.skill = l.other
WHERE a.skill < b.skill AND weight >= 5
