WITH found AS (
    SELECT * FROM albums WHERE list_contains(regexp_extract_all(title, '[\pL\pN]+'), 'Night')
),
facets AS (
    SELECT 'country' AS facet, country AS value, title FROM found
    UNION SELECT 'status', status, title FROM found
    UNION SELECT 'decade', (year::BIGINT // 10 * 10) || '-' || (year::BIGINT // 10 * 10 + 10), title
    FROM found WHERE year >= 1900
    UNION SELECT 'style', unnest(styles), title FROM found JOIN performers ON performer = name
)
SELECT facet, value, count(*) AS hits FROM facets WHERE value IS NOT NULL GROUP BY ALL
