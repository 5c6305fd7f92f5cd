-- uses: parse_posting_dates
SELECT timezone('UTC', instants.collected_at)::DATE AS collected_date,
       coalesce(source, 'unknown') AS source,
       count(*) AS raw_rows,
       max(instants.collected_at) AS last_collected_at
FROM raw_postings JOIN parse_posting_dates instants USING (seq)
WHERE run_date - collected_date BETWEEN 0 AND 7
GROUP BY ALL
