-- uses: parse_posting_dates
WITH sightings AS (
    SELECT external_id, instants.collected_at AS seen,
           epoch_us(seen) - epoch_us(lag(seen) OVER (PARTITION BY external_id ORDER BY seen))
               > 72 * 3600000000 AS after_pause
    FROM raw_postings JOIN parse_posting_dates instants USING (seq)
    WHERE external_id IS NOT NULL AND seen IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY external_id ORDER BY seen) AS spell
    FROM sightings
)
SELECT external_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS sightings
FROM numbered
GROUP BY external_id, spell
