WITH runs AS (
    SELECT collector, run_date, list_distinct(list(external_id)) AS ids
    FROM raw_postings
    GROUP BY collector, run_date
), compared AS (
    SELECT *,
           coalesce(lag(ids) OVER earlier, []) AS previous_ids,
           coalesce(flatten(list(ids) OVER earlier), []) AS earlier_ids
    FROM runs
    WINDOW earlier AS (
        PARTITION BY collector ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT collector, run_date,
       len(ids) AS listed,
       listed - len(list_intersect(ids, earlier_ids)) AS new_postings,
       len(list_intersect(ids, previous_ids)) AS continued,
       listed - new_postings - continued AS returned,
       len(previous_ids) - continued AS gone
FROM compared
