-- The board's postings followed by the channels', numbered in the order of collection.
-- uses: collect_vacancies, channel_postings
SELECT row_number() OVER (ORDER BY search_id NULLS LAST, page, item_no, channel, message_id DESC)
           AS seq,
       * REPLACE (timezone('UTC', collected_at)::VARCHAR AS collected_at)
FROM (
    SELECT * FROM collect_vacancies
    UNION ALL BY NAME
    SELECT * REPLACE (timezone('UTC', published_at)::VARCHAR AS published_at) FROM channel_postings
)
