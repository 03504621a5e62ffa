WITH written AS (
    SELECT DISTINCT name, country, gender, type, born, died, styles
    FROM performer_writes
    WHERE name IS NOT NULL
        AND write_id IN (SELECT max(write_id) FROM performer_writes GROUP BY name)
    UNION ALL
    SELECT * FROM performers ANTI JOIN performer_writes USING (name)
),
cleaned AS (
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
    FROM written
),
sides AS (
    SELECT name, country, false AS refreshed FROM performers
    UNION ALL SELECT name, country, true FROM cleaned
)
SELECT (year::BIGINT // 10 * 10) || '-' || (year::BIGINT // 10 * 10 + 10) AS decade, p.country,
    count(*) FILTER (NOT refreshed) AS count_before,
    count(*) FILTER (refreshed) AS count_after
FROM albums JOIN sides p ON performer = name
WHERE year >= 1900 AND p.country <> 'Unknown'
GROUP BY ALL
