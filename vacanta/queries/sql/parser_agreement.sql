-- batch: advertised_jobs
-- uses: posting_keys
WITH named AS (
    SELECT seq, on_board, b.external_id, duplicate_key,
           [CASE WHEN given = 'intern/junior' THEN 'junior' ELSE nullif(given, 'unknown') END
            FOR given IN [(salary_from + 0)::VARCHAR, (salary_to + 0)::VARCHAR, salary_currency,
                          remote_type, seniority]] AS fields
    FROM batch b JOIN posting_keys USING (seq)
    WHERE is_named
), partners AS (
    SELECT duplicate_key, arg_max(fields, seq) AS fields
    FROM named
    WHERE on_board
    GROUP BY duplicate_key
    HAVING count(DISTINCT external_id) = 1
), compared AS (
    SELECT generate_subscripts(m.fields, 1) AS place,
           unnest(m.fields) AS parsed, unnest(p.fields) AS stated
    FROM named m JOIN partners p USING (duplicate_key)
    WHERE NOT on_board
)
SELECT field,
       count(c.place) AS pairs,
       count(*) FILTER (parsed = stated) AS agreed,
       count(*) FILTER (parsed <> stated) AS differed,
       count(stated) FILTER (parsed IS NULL) AS missed,
       count(parsed) FILTER (stated IS NULL) AS extra,
       agreed / nullif(count(stated), 0) AS agreement
FROM (VALUES (1, 'salary_from'), (2, 'salary_to'), (3, 'salary_currency'),
             (4, 'remote_type'), (5, 'seniority')) f(place, field)
LEFT JOIN compared c ON c.place = f.place
GROUP BY field
