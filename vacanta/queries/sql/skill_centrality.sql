-- uses: skill_links
WITH RECURSIVE nodes AS (
    SELECT skill, count(*) AS neighbours, sum(weight)::BIGINT AS strength, count(*) OVER () AS total
    FROM skill_links
    GROUP BY skill
), scores(iteration, skill, score) AS (
    SELECT 0, skill, 1 / total FROM nodes
    UNION ALL
    SELECT iteration + 1, other, 0.15 / total + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (skill) JOIN skill_links USING (skill)
    WHERE iteration < 20
    GROUP BY iteration, other, total
)
SELECT skill, neighbours, strength, score
FROM scores JOIN nodes USING (skill)
WHERE iteration = 20
