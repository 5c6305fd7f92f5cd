-- uses: clean_posting_text
SELECT seq,
       CASE WHEN regexp_matches(lower(title),
                 'machine learning|ml engineer|deep learning|ai engineer|инженер ml|инженер ai'
                 || '|инженер машинного обучения')
            THEN 'ML Engineer'
            WHEN regexp_matches(lower(title),
                 'data engineer|data pipeline|etl|data platform|инженер данных'
                 || '|data infrastructure|analytics engineer|инженер аналитики')
            THEN 'Data Engineer'
            WHEN regexp_matches(lower(title),
                 'data analyst|analytics|bi analyst|business analyst|аналитик данных'
                 || '|data scientist')
             AND NOT regexp_matches(lower(title),
                 'финансовый|системный|бизнес-аналитик|бизнес аналитик|менеджер|продаж|маркетолог'
                 || '|сметчик|проектировщик|директор|координатор|инженер пто|девопс|devops'
                 || '|сервисный')
            THEN 'Data Analyst'
            ELSE 'Other' END AS role_category
FROM clean_posting_text
