WITH history AS (
    SELECT * FROM performer_writes WHERE name IS NOT NULL
    UNION ALL BY NAME
    SELECT *, ['country', 'gender', 'type', 'born', 'died', 'styles'] AS changed FROM performers
)
SELECT
    name,
    first(country ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, 'country')) AS country,
    first(gender ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, 'gender')) AS gender,
    first(type ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, 'type')) AS type,
    first(born ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, 'born')) AS born,
    first(died ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, 'died')) AS died,
    first(styles ORDER BY write_id DESC NULLS LAST)
        FILTER (list_contains(changed, 'styles')) AS styles
FROM history
WHERE list_has_any(changed, ['country', 'gender', 'type', 'born', 'died', 'styles'])
GROUP BY name
