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
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(born, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND born >= '0001'
            THEN try_cast(born AS DATE) END AS born_on,
        CASE WHEN regexp_full_match(died, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND died >= '0001'
            THEN try_cast(died AS DATE) END AS died_on
    FROM cleaned
)
SELECT title, performer, year, died, (year - year(died_on))::INTEGER AS years_after
FROM albums JOIN dated ON performer = name
WHERE year >= 1900 AND year > year(died_on)
