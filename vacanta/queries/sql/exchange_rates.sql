-- uses: usable_rate_documents, fallback_rates
WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM rate_documents
)
SELECT run_date, entry.key AS currency, try_cast(entry.value::VARCHAR AS DOUBLE) AS per_usd,
       false AS is_fallback
FROM usable_rate_documents, json_each(rates) entry
WHERE per_usd > 0
UNION ALL
SELECT run_date, unnest((SELECT list(f) FROM fallback_rates f), recursive := true), true
FROM days ANTI JOIN usable_rate_documents USING (run_date)
