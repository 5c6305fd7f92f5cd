-- uses: skill_mentions
WITH RECURSIVE holders(skills, job_id) AS (
    SELECT [skill], job_id FROM skill_mentions
    UNION ALL
    SELECT list_append(h.skills, skill) AS grown, job_id
    FROM holders h JOIN skill_mentions USING (job_id)
    WHERE skill > h.skills[-1] AND len(h.skills) < 5
    QUALIFY 100 * count(*) OVER (PARTITION BY grown)
            >= greatest(500, (SELECT count(DISTINCT job_id) FROM skill_mentions))
)
SELECT skills, len(skills)::INT AS bundle_size, count(*) AS jobs,
       jobs / (SELECT count(DISTINCT job_id) FROM skill_mentions) AS support
FROM holders
WHERE len(skills) >= 2
GROUP BY skills
