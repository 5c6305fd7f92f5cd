-- The board's postings and the latest version of each channel post, in one numbered table.
-- uses: collected_postings
SELECT *, channel IS NULL AS on_board
FROM collected_postings
QUALIFY on_board OR run_date = max(run_date) OVER (PARTITION BY external_id)
