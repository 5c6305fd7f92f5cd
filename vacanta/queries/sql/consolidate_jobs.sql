-- uses: duplicate_groups, clean_posting_text, salaries_usd, posting_skills
WITH copies AS (
    SELECT group_id, external_id, seq, run_date, source, clean.title, clean.company, clean.location,
           salary_from, salary_to, salary_currency, salary_usd_mid, posting_skills.skills,
           row_number() OVER (ORDER BY collector != 'headhunter', run_date DESC, seq DESC) AS place
    FROM batch
    JOIN duplicate_groups USING (external_id)
    JOIN clean_posting_text clean USING (seq)
    JOIN salaries_usd USING (seq)
    JOIN posting_skills USING (seq)
), jobs AS (
    SELECT group_id,
           arg_min(title, place) FILTER (title != '') AS title,
           arg_min(company, place) FILTER (company != '') AS company,
           arg_min(location, place) FILTER (location != '') AS location,
           arg_min(seq, place) FILTER (isfinite(salary_usd_mid) AND salary_usd_mid > 0) AS salary_seq,
           list_sort(list_distinct(flatten(list(skills)))) AS skills,
           list_sort(list_distinct(list(source))) AS sources,
           count(DISTINCT external_id) AS postings,
           min(run_date) AS first_run_date,
           max(run_date) AS last_run_date
    FROM copies
    GROUP BY group_id
)
SELECT jobs.group_id, jobs.title, jobs.company, jobs.location,
       salary_seq, salary_from, salary_to, salary_currency, salary_usd_mid,
       jobs.skills, sources, postings, first_run_date, last_run_date
FROM jobs LEFT JOIN copies ON seq = salary_seq
