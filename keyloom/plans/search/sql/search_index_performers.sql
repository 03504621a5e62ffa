WITH entries AS (
    SELECT 'name' AS field, unnest(regexp_extract_all(name, '[\pL\pN]+')) AS term, name
    FROM performers
    UNION SELECT 'born', unnest(regexp_extract_all(born, '[\pL\pN]+')), name FROM performers
    UNION SELECT 'died', unnest(regexp_extract_all(died, '[\pL\pN]+')), name FROM performers
    UNION SELECT 'styles', unnest(regexp_extract_all(style, '[\pL\pN]+')), name
    FROM (SELECT name, unnest(styles) AS style FROM performers)
    UNION SELECT 'country', country, name FROM performers WHERE country IS NOT NULL
    UNION SELECT 'gender', gender, name FROM performers WHERE gender IS NOT NULL
    UNION SELECT 'type', type, name FROM performers WHERE type IS NOT NULL
)
SELECT * FROM entries
