-- Each day's latest usable document, reduced to its object of rates.
SELECT run_date, arg_max(rates, document_id) AS rates
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body -> '$.conversion_rates' END AS rates
    FROM rate_documents
)
WHERE status = 200 AND json_type(rates) = 'OBJECT'
GROUP BY run_date
