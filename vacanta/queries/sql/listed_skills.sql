-- uses: batch
WITH spelled AS (
    SELECT seq,
           [regexp_replace(lower(skill),
                           '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            FOR skill IN coalesce(skills, [])] AS spellings
    FROM batch
), named AS (
    SELECT seq,
           [CASE WHEN skill IN ('python3', 'py') THEN 'python'
                 WHEN skill IN ('postgresql', 'postgressql') THEN 'postgres'
                 WHEN skill IN ('ms sql', 'mssql') THEN 'sql server'
                 WHEN skill IN ('aws s3', 'amazon s3') THEN 's3'
                 WHEN skill IN ('scikit learn', 'sklearn') THEN 'scikit-learn'
                 WHEN skill IN ('tensorflow 2', 'tf') THEN 'tensorflow'
                 WHEN skill = 'machine learning' THEN 'ml'
                 WHEN skill = 'deep learning' THEN 'dl'
                 WHEN skill = 'natural language processing' THEN 'nlp'
                 WHEN skill = 'computer vision' THEN 'cv'
                 WHEN skill = 'apache spark' THEN 'spark'
                 WHEN skill = 'apache kafka' THEN 'kafka'
                 WHEN skill = 'apache airflow' THEN 'airflow'
                 WHEN skill = 'google bigquery' THEN 'bigquery'
                 WHEN skill = 'microsoft azure' THEN 'azure'
                 WHEN skill = 'google cloud platform' THEN 'gcp'
                 WHEN skill = 'amazon web services' THEN 'aws'
                 ELSE skill END
            FOR skill IN spellings IF length(skill) >= 2] AS names
    FROM spelled
)
SELECT seq, [name FOR name, place IN names IF list_position(names, name) = place] AS skills
FROM named
