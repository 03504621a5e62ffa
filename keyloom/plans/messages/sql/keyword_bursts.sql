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
minutes AS (
    SELECT keyword, date_trunc('minute', received_at) AS began, count(*) AS count
    FROM occurrences
    GROUP BY ALL
)
SELECT keyword, began::VARCHAR AS minute, count, coalesce(sum(count) OVER (
    PARTITION BY keyword ORDER BY began
    RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
), 0)::BIGINT AS previous
FROM minutes
QUALIFY count >= 3 AND 10 * count > 3 * previous
    AND began >= (SELECT date_trunc('minute', min(received_at)) + INTERVAL 10 MINUTE FROM messages)
