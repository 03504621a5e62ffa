WITH tokens AS (
    SELECT *, unnest(pieces) AS token, generate_subscripts(pieces, 1)::INTEGER AS token_no
    FROM (SELECT *, regexp_extract_all(lower(text), '[^ \x09-\x0D]+') AS pieces FROM messages)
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
SELECT message_id, token_no, token, keyword FROM occurrences
