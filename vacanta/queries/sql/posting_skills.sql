-- uses: clean_posting_text, listed_skills
WITH found AS (
    SELECT seq,
           [[term FOR term IN [
                 'python', 'sql', 'spark', 'kafka', 'airflow', 'dbt', 'docker', 'kubernetes', 'aws',
                 'gcp', 'azure', 'tableau', 'power bi', 'looker', 'scikit-learn', 'tensorflow',
                 'pytorch', 'pandas', 'numpy', 'postgres', 'mysql', 'mongodb', 'redis',
                 'elasticsearch', 'hadoop', 'hive', 'presto', 'trino', 'snowflake', 'databricks',
                 'git', 'linux', 'bash', 'r', 'scala', 'java'
             ] IF contains(fenced, '<' || replace(replace(term, ' ', '> <'), '-', '>-<') || '>')]
            FOR fenced IN [regexp_replace(lower(title), '[\pL\pN_]+', '<\0>', 'g'),
                           regexp_replace(lower(description), '[\pL\pN_]+', '<\0>', 'g')]] AS found
    FROM clean_posting_text
), merged AS (
    SELECT seq, found, skills || found[1] || found[2] AS names
    FROM found JOIN listed_skills USING (seq)
)
SELECT seq, found[1] AS title_skills, found[2] AS description_skills,
       [name FOR name, place IN names IF list_position(names, name) = place] AS skills
FROM merged
