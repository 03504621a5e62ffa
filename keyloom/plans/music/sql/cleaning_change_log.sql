WITH cleaned AS (
    SELECT
        name,
        CASE WHEN regexp_full_match(
            coalesce(country, ''),
            '[\t-\r\x1C- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}\p{Zl}\p{Zp}]*'
        ) THEN 'Unknown' ELSE country END AS country,
        gender,
        type,
        CASE
            WHEN regexp_full_match(born, '[0-9]{4}') THEN born || '-01-01'
            WHEN regexp_full_match(born, '[0-9]{4}-[0-9]{2}') THEN born || '-01'
            ELSE born
        END AS born,
        CASE
            WHEN regexp_full_match(died, '[0-9]{4}') THEN died || '-01-01'
            WHEN regexp_full_match(died, '[0-9]{4}-[0-9]{2}') THEN died || '-01'
            ELSE died
        END AS died,
        styles
    FROM performers
),
cells AS (
    SELECT
        name,
        unnest(['country', 'born', 'died']) AS column_name,
        unnest([p.country, p.born, p.died]) AS old_value,
        unnest([c.country, c.born, c.died]) AS new_value
    FROM performers p JOIN cleaned c USING (name)
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
