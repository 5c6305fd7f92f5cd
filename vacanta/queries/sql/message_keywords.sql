-- Every distinct message with the relevance keywords that it contains.
SELECT *,
       [keyword FOR keyword IN [
            'data analyst', 'data engineer', 'machine learning', 'ml engineer', 'аналитик данных',
            'инженер данных', 'data science', 'аналитик', 'bi analyst', 'etl', 'analytics'
        ] IF contains(lower(text), keyword)] AS keywords
FROM (SELECT DISTINCT * FROM channel_messages)
