-- uses: search_items
WITH details AS (
    SELECT * FROM vacancy_details
    WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY run_date, vacancy_id ORDER BY fetch_id DESC) = 1
)
SELECT search_id, page, item_no, i.run_date,
       'headhunter' AS source,
       'hh_' || (item ->> '$.id') AS external_id,
       item ->> '$.name' AS title,
       item ->> '$.employer.name' AS company,
       item ->> '$.area.name' AS location,
       'Kazakhstan' AS country,
       try_cast((item -> '$.salary.from')::VARCHAR AS DOUBLE) AS salary_from,
       try_cast((item -> '$.salary.to')::VARCHAR AS DOUBLE) AS salary_to,
       item ->> '$.salary.currency' AS salary_currency,
       CASE WHEN (item ->> '$.schedule.id') = 'remote' THEN 'remote'
            WHEN (item ->> '$.schedule.id') = 'flexible' THEN 'hybrid'
            WHEN (item ->> '$.schedule.id') IN ('fullDay', 'shift', 'flyInFlyOut') THEN 'on-site'
            ELSE 'unknown' END AS remote_type,
       CASE WHEN (item ->> '$.experience.id') = 'noExperience' THEN 'intern/junior'
            WHEN (item ->> '$.experience.id') = 'between1And3' THEN 'mid'
            WHEN (item ->> '$.experience.id') IN ('between3And6', 'moreThan6') THEN 'senior'
            ELSE 'unknown' END AS seniority,
       coalesce([skill.name FOR skill IN key_skills], []) AS skills,
       coalesce(description, '') AS description,
       item ->> '$.alternate_url' AS url,
       item ->> '$.published_at' AS published_at,
       i.fetched_at AS collected_at
FROM search_items i
LEFT JOIN details d ON d.run_date = i.run_date AND d.vacancy_id = (item ->> '$.id')
WHERE (item ->> '$.id') IS NOT NULL
