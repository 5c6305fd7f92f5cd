-- uses: batch
SELECT seq,
       nullif(nullif(
           trim(regexp_replace(COLUMNS('^(title|company|location)$'),
                               '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')),
           'nan'), 'None') AS '\0',
       trim(regexp_replace(regexp_replace(coalesce(description, ''), '<[^>]+>', ' ', 'g'),
                           '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS description
FROM batch
