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
)
SELECT keyword,
    (time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND)::VARCHAR AS "interval",
    count(*) AS count
FROM occurrences
GROUP BY ALL
