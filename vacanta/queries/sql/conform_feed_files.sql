WITH files AS (
    SELECT DISTINCT file_id, collector, run_date,
           CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM feed_files
), records AS (
    SELECT file_id, (generate_subscripts(elements, 1) - 1)::INT AS record_no, collector, run_date,
           unnest(elements) AS posting
    FROM (SELECT *, json_extract(document, '$[*]') AS elements FROM files)
    WHERE json_type(document) = 'ARRAY'
), objects AS (
    SELECT *,
           map_from_entries([(name, posting ->> name) FOR name IN list_distinct(json_keys(posting))
                             IF json_type(json_extract(posting, name)) = 'VARCHAR']) AS strings
    FROM records
    WHERE json_type(posting) = 'OBJECT'
)
SELECT file_id, record_no, collector, run_date,
       strings['source'] AS source, strings['external_id'] AS external_id,
       strings['title'] AS title, strings['company'] AS company,
       strings['location'] AS location, strings['country'] AS country,
       try_cast((posting -> 'salary_from')::VARCHAR AS DOUBLE) AS salary_from,
       try_cast((posting -> 'salary_to')::VARCHAR AS DOUBLE) AS salary_to,
       strings['salary_currency'] AS salary_currency,
       strings['remote_type'] AS remote_type, strings['seniority'] AS seniority,
       [CASE WHEN json_type(skill) = 'VARCHAR' THEN skill ->> '$' END
        FOR skill IN json_extract(posting, '$.skills[*]')] AS skills,
       strings['description'] AS description, strings['url'] AS url,
       strings['published_at'] AS published_at, strings['collected_at'] AS collected_at
FROM objects
