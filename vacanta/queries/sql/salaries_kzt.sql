-- uses: job_facts, exchange_rates
SELECT job_id, coalesce(per_usd, 450) AS kzt_per_usd,
       round(try_cast(COLUMNS('salary_usd_(.*)')::VARCHAR AS DECIMAL(24, 4))
             * kzt_per_usd::VARCHAR::DECIMAL(14, 6))::DOUBLE AS 'salary_kzt_\1'
FROM job_facts LEFT JOIN exchange_rates ON run_date = collected_on AND currency = 'KZT'
