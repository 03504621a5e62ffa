WITH history AS (
    SELECT * FROM performer_writes WHERE name IS NOT NULL
    UNION ALL BY NAME
    SELECT *, ['country', 'gender', 'type', 'born', 'died', 'styles'] AS changed FROM performers
),
cells AS (
    SELECT name, write_id, changed,
        unnest(['country', 'gender', 'type', 'born', 'died', 'styles']) AS column_name,
        unnest([country, gender, type, born, died, to_json(styles)::VARCHAR]) AS value
    FROM history
)
SELECT name, column_name,
    first(value ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, column_name)) AS intended,
    first(value ORDER BY write_id DESC NULLS LAST) AS written
FROM cells
GROUP BY name, column_name
HAVING intended IS DISTINCT FROM written
