-- uses: duplicate_audit, parse_posting_dates, salaries_usd, posting_skills
-- uses: work_mode_and_seniority, role_categories
SELECT seq, batch.run_date, batch.external_id, fingerprint, batch.source,
       clean.title, clean.company, clean.location, country,
       salary_from, salary_to, salary_currency, salary_usd_from, salary_usd_to, salary_usd_mid,
       labels.remote_type, labels.seniority, role_category, posting_skills.skills, url,
       instants.published_at, instants.collected_at, clean.description
FROM batch
JOIN duplicate_audit USING (seq)
JOIN posting_keys USING (seq)
JOIN clean_posting_text clean USING (seq)
JOIN parse_posting_dates instants USING (seq)
JOIN salaries_usd USING (seq)
JOIN posting_skills USING (seq)
JOIN work_mode_and_seniority labels USING (seq)
JOIN role_categories USING (seq)
WHERE outcome = 'kept'
