WITH written AS (
    SELECT DISTINCT name, country, gender, type, born, died, styles
    FROM performer_writes
    WHERE name IS NOT NULL
        AND write_id IN (SELECT max(write_id) FROM performer_writes GROUP BY name)
    UNION ALL
    SELECT * FROM performers ANTI JOIN performer_writes USING (name)
),
old_entries AS (
    SELECT 'name' AS field, unnest(regexp_extract_all(name, '[\pL\pN]+')) AS term, name
    FROM performers
    UNION SELECT 'born', unnest(regexp_extract_all(born, '[\pL\pN]+')), name FROM performers
    UNION SELECT 'died', unnest(regexp_extract_all(died, '[\pL\pN]+')), name FROM performers
    UNION SELECT 'styles', unnest(regexp_extract_all(style, '[\pL\pN]+')), name
    FROM (SELECT name, unnest(styles) AS style FROM performers)
    UNION SELECT 'country', country, name FROM performers WHERE country IS NOT NULL
    UNION SELECT 'gender', gender, name FROM performers WHERE gender IS NOT NULL
    UNION SELECT 'type', type, name FROM performers WHERE type IS NOT NULL
),
new_entries AS (
    SELECT 'name' AS field, unnest(regexp_extract_all(name, '[\pL\pN]+')) AS term, name
    FROM written
    UNION SELECT 'born', unnest(regexp_extract_all(born, '[\pL\pN]+')), name FROM written
    UNION SELECT 'died', unnest(regexp_extract_all(died, '[\pL\pN]+')), name FROM written
    UNION SELECT 'styles', unnest(regexp_extract_all(style, '[\pL\pN]+')), name
    FROM (SELECT name, unnest(styles) AS style FROM written)
    UNION SELECT 'country', country, name FROM written WHERE country IS NOT NULL
    UNION SELECT 'gender', gender, name FROM written WHERE gender IS NOT NULL
    UNION SELECT 'type', type, name FROM written WHERE type IS NOT NULL
)
SELECT *, 'remove' AS action FROM (FROM old_entries EXCEPT FROM new_entries)
UNION ALL
SELECT *, 'add' FROM (FROM new_entries EXCEPT FROM old_entries)
