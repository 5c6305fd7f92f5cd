-- uses: posting_keys
WITH carried AS (
    SELECT duplicate_key, source, min(run_date) AS first_day
    FROM posting_keys
    WHERE is_named AND source IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT mine.*, min(other.first_day) AS first_day_elsewhere,
           bool_or(other.source = 'headhunter') AS on_board
    FROM carried mine
    LEFT JOIN carried other
           ON other.duplicate_key = mine.duplicate_key AND other.source <> mine.source
    GROUP BY ALL
)
SELECT source,
       count(*) AS jobs,
       count(*) FILTER (first_day_elsewhere IS NULL) AS exclusive_jobs,
       count(*) FILTER (on_board) AS also_on_board,
       count(*) FILTER (first_day < first_day_elsewhere) AS led_jobs
FROM compared
GROUP BY source
