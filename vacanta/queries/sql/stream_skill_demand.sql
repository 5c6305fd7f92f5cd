-- uses: skill_mentions
SELECT last_day,
       row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, skill)::INT AS place,
       skill, count(*) AS jobs
FROM (
    SELECT skill, published_on + unnest(range(7))::INT AS last_day
    FROM skill_mentions
    WHERE published_on IS NOT NULL
)
GROUP BY last_day, skill
QUALIFY place <= 10
