WITH judged AS (
    SELECT 'search_pages' AS origin, search_id || '/' || page AS record_id, run_date,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
                WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'malformed' END AS reason
    FROM search_pages
    UNION
    SELECT 'rate_documents', document_id::VARCHAR, run_date,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
                WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'malformed' END
    FROM rate_documents
    UNION
    SELECT 'vacancy_details', fetch_id::VARCHAR, run_date,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed' END
    FROM vacancy_details
    UNION
    SELECT 'feed_files', file_id::VARCHAR, run_date,
           CASE WHEN try(json_type(body)) IS DISTINCT FROM 'ARRAY' THEN 'malformed' END
    FROM feed_files
    UNION
    SELECT 'raw_postings', seq::VARCHAR, run_date,
           CASE WHEN external_id IS NULL THEN 'no_external_id'
                WHEN source IS NULL THEN 'no_source' END
    FROM raw_postings
)
SELECT * FROM judged WHERE reason IS NOT NULL
