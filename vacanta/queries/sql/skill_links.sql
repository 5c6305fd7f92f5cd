-- Every two different skills, in both directions, with the number of jobs that name both.
-- uses: skill_mentions
SELECT a.skill, b.skill AS other, count(*) AS weight
FROM skill_mentions a JOIN skill_mentions b ON a.job_id = b.job_id AND a.skill <> b.skill
GROUP BY ALL
