WITH RECURSIVE spellings AS (
    SELECT company, count(*) AS jobs,
           array_to_string([word FOR word IN regexp_extract_all(lower(company), '[\pL\pN]+')
                            IF word NOT IN ('тоо', 'ао', 'llp', 'llc', 'jsc', 'ltd')], ' ') AS core
    FROM warehouse_jobs
    WHERE company IS NOT NULL
    GROUP BY company
), shortened AS (
    SELECT company, place, core[:place - 1] || core[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(core) + 1)) AS place FROM spellings)
    WHERE length(core) >= 8
), links(a, b) AS (
    SELECT x.company, y.company FROM spellings x JOIN spellings y USING (core) WHERE core <> ''
    UNION
    SELECT x.company, y.company FROM shortened x JOIN shortened y USING (place, rest)
    UNION
    SELECT unnest([x.company, y.company]), unnest([y.company, x.company])
    FROM shortened x JOIN spellings y ON core = rest
    WHERE length(core) >= 8
), reachable(company, other) AS (
    SELECT company, company FROM spellings
    UNION
    SELECT company, b FROM reachable JOIN links ON a = other
)
SELECT mine.company, mine.jobs,
       first(member.company ORDER BY member.jobs DESC, member.company) AS canonical,
       sum(member.jobs)::BIGINT AS group_jobs
FROM spellings mine
JOIN reachable USING (company)
JOIN spellings member ON member.company = other
GROUP BY mine.company, mine.jobs
