-- One row per job and distinct skill.
-- uses: job_facts
SELECT *, unnest(skill_set) AS skill FROM job_facts
