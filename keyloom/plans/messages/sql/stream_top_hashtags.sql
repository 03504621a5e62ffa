WITH tokens AS (
    SELECT *, unnest(regexp_extract_all(lower(text), '[^ \x09-\x0D]+')) AS token FROM messages
),
counts AS (
    SELECT (time_bucket(INTERVAL 5 MINUTE, received_at) + INTERVAL 5 MINUTE)::VARCHAR AS window_end,
        token AS hashtag, count(*) AS count
    FROM tokens
    WHERE token LIKE '#_%'
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY window_end ORDER BY count DESC, hashtag)::INTEGER AS rank
    FROM counts
)
SELECT window_end, rank, hashtag, count FROM ranked WHERE rank <= 10
UNION ALL
SELECT window_end, 11, 'Others', coalesce(sum(count) FILTER (rank > 10), 0)::BIGINT
FROM ranked
GROUP BY window_end
