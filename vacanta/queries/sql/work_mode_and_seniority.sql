-- uses: clean_posting_text
SELECT seq,
       CASE WHEN spelling IN ('remote', 'hybrid') THEN spelling
            WHEN spelling IN ('on-site', 'on site', 'onsite') THEN 'on-site'
            ELSE 'unknown' END AS remote_type,
       CASE WHEN seniority = 'intern/junior' THEN 'junior'
            WHEN seniority NOT IN ('', 'unknown') THEN seniority
            WHEN regexp_matches(lowered, 'senior|sr\.|lead|principal|staff') THEN 'senior'
            WHEN regexp_matches(lowered, 'junior|jr\.|intern|trainee|entry') THEN 'junior'
            WHEN regexp_matches(lowered, 'middle|mid') THEN 'mid'
            ELSE 'unknown' END AS seniority
FROM (
    SELECT seq, seniority, lower(clean.title) AS lowered,
           regexp_replace(lower(remote_type),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               AS spelling
    FROM batch JOIN clean_posting_text clean USING (seq)
)
