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
SELECT keyword, date_trunc('minute', ts)::VARCHAR AS minute, count(*) AS count,
    count(DISTINCT CASE
        WHEN received_at < TIMESTAMP '2014-12-31 23:00:00' THEN 1
        WHEN received_at < TIMESTAMP '2015-01-01 01:00:00' THEN 2
        ELSE 3
    END)::INTEGER AS loads
FROM occurrences
WHERE ts IS NOT NULL
GROUP BY ALL
