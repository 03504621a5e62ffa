WITH marked AS (
    SELECT user_id, received_at,
        len(list_filter(
            regexp_extract_all(lower(text), '[^ \x09-\x0D]+'),
            lambda token: token IN ('love', 'hate', ':)', ':-)', ':(', ':-(')
        )) AS tracked,
        received_at - INTERVAL 5 MINUTE
            > lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS opens
    FROM messages
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY received_at) AS visit
    FROM marked
)
SELECT user_id, date_trunc('second', min(received_at))::VARCHAR AS started,
    date_trunc('second', max(received_at))::VARCHAR AS ended,
    count(*) AS deliveries, coalesce(sum(tracked), 0)::BIGINT AS keywords
FROM numbered
GROUP BY user_id, visit
