WITH lines AS (
    SELECT DISTINCT run_date, channel, message_id, text,
           [regexp_replace(line, '^[\t\x1f\pZ]*[🔥💼📌👉#]*[\t\x1f\pZ]*|[\t\x1f\pZ]+$', '', 'g')
            FOR line IN regexp_split_to_array(text, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]')]
               AS lines,
           [regexp_extract(text, '(?i)' || word || '[:\t-\r\x1c-\x1f\x85\pZ]+'
                                 || '([^:\t-\r\x1c-\x1f\x85\pZ][^\n]*)', 1)
            FOR word IN ['компания', 'company', 'работодатель']] AS labelled
    FROM channel_messages
)
SELECT run_date, channel, message_id,
       ([line FOR line IN lines IF length(line) > 5])[1][:120] AS title,
       regexp_replace(([rest FOR rest IN labelled IF rest <> ''])[1],
                      '[\t-\r\x1c-\x1f\x85\pZ]+$', '')[:100] AS company,
       ([place FOR place IN [
            'Алматы', 'Астана', 'Almaty', 'Astana', 'Шымкент', 'Remote', 'Удалённо', 'Удаленно'
         ] IF contains(lower(text), lower(place))])[1] AS location
FROM lines
