WITH tokens AS (
    SELECT *, unnest(regexp_extract_all(lower(text), '[^ \x09-\x0D]+')) AS token FROM messages
),
occurrences AS (
    SELECT *, CASE
        WHEN token IN (':)', ':-)') THEN 'joy'
        WHEN token IN (':(', ':-(') THEN 'sadness'
        WHEN token IN ('love', 'hate') THEN token
    END AS keyword
    FROM tokens
    WHERE keyword IS NOT NULL
),
windows AS (
    SELECT keyword IN ('love', 'joy') AS glad,
        time_bucket(INTERVAL 5 SECOND, received_at) + to_seconds(unnest(range(5, 65, 5))) AS closes
    FROM occurrences
)
SELECT closes::VARCHAR AS window_end, count(*) FILTER (glad) AS positive,
    count(*) FILTER (NOT glad) AS negative, avg(if(glad, 1, -1)) AS mood
FROM windows
GROUP BY closes
