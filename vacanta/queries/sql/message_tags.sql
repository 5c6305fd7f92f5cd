SELECT run_date, channel, message_id,
       CASE WHEN regexp_matches(lowered, 'remote|удалённо|удаленно|дистанционно') THEN 'remote'
            WHEN regexp_matches(lowered, 'гибрид|hybrid') THEN 'hybrid'
            WHEN regexp_matches(lowered, 'офис|office|на месте') THEN 'on-site'
            ELSE 'unknown' END AS remote_type,
       CASE WHEN regexp_matches(lowered, 'senior|lead|principal') THEN 'senior'
            WHEN regexp_matches(lowered, 'junior|стажёр|intern|trainee') THEN 'junior'
            WHEN regexp_matches(lowered, 'middle|mid') THEN 'mid'
            ELSE 'unknown' END AS seniority,
       [term FOR term IN [
            'python', 'sql', 'spark', 'kafka', 'airflow', 'dbt', 'docker', 'kubernetes', 'aws',
            'gcp', 'azure', 'tableau', 'power bi', 'looker', 'scikit-learn', 'tensorflow',
            'pytorch', 'pandas', 'numpy', 'postgres', 'postgresql', 'mysql', 'mongodb',
            'clickhouse', 'hadoop', 'snowflake', 'databricks', 'git', 'linux', 'scala', 'java',
            'powerbi', 'superset'
        ] IF contains(fenced, regexp_replace(term, '[\pL\pN_]+', '<\0>', 'g'))] AS skills
FROM (
    SELECT DISTINCT run_date, channel, message_id, lower(coalesce(text, '')) AS lowered,
           regexp_replace(lowered, '[\pL\pN_]+', '<\0>', 'g') AS fenced
    FROM channel_messages
)
