-- What the log of each daily run says, apart from its duration.
-- uses: daily_etl, usable_rate_documents
SELECT run_date,
       if(run_date IN (SELECT run_date FROM batch), 'finished', 'no_records') AS outcome,
       (SELECT count(*) FROM batch WHERE batch.run_date = runs.run_date) AS raw_rows,
       (SELECT count(*) FROM transform_postings t WHERE t.run_date = runs.run_date) AS clean_rows,
       (SELECT count(*) FROM daily_etl d WHERE d.run_date = runs.run_date) AS inserted_rows,
       (SELECT count(*)
        FROM collect_vacancies v
        ANTI JOIN vacancy_details d
            ON d.status = 200 AND d.run_date = v.run_date AND 'hh_' || vacancy_id = external_id
        WHERE v.run_date = runs.run_date) AS missing_details,
       run_date NOT IN (SELECT run_date FROM usable_rate_documents) AS fallback_rates
FROM (SELECT run_date FROM search_pages UNION SELECT run_date FROM channel_messages) runs
