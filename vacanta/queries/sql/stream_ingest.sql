-- uses: inserted_jobs
SELECT * FROM inserted_jobs
