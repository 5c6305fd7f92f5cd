-- uses: batch
WITH pieces AS (
    SELECT seq,
           [regexp_extract(
                written,
                '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)'
                || '(?:Z|([+-])(\d\d):?(\d\d))?)? *$',
                ['day', 'time', 'sign', 'hours', 'minutes'])
            FOR written IN [published_at, collected_at]] AS pieces
    FROM batch
), instants AS (
    SELECT seq,
           [timezone('UTC', try_cast(trim(p.day || ' ' || p.time[:15]) AS TIMESTAMP)
                - to_minutes(coalesce(try_cast(p.sign || p.hours AS INT) * 60
                                      + try_cast(p.sign || p.minutes AS INT), 0)))
            FOR p IN pieces] AS instants
    FROM pieces
)
SELECT seq, instants[1] AS published_at, instants[2] AS collected_at FROM instants
