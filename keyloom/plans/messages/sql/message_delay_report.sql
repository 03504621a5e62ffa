SELECT allowed_seconds, count(message_id) AS on_time,
    (SELECT count(*) FROM messages) - count(message_id) AS diverted,
    1 - count(message_id) / (SELECT nullif(count(*), 0) FROM messages) AS diverted_share
FROM unnest([1, 5, 15, 60, 300, 1800, 7200]) AS allowances(allowed_seconds)
LEFT JOIN messages ON received_at BETWEEN ts AND ts + to_seconds(allowed_seconds)
GROUP BY allowed_seconds
