WITH years AS (
    SELECT performer AS name, year, count(*) AS albums, min(title) AS title,
        coalesce(year - lag(year) OVER (PARTITION BY performer ORDER BY year), 0) AS pause
    FROM albums
    WHERE year >= 1900
    GROUP BY performer, year
)
SELECT
    name,
    coalesce(sum(albums), 0)::BIGINT AS album_count,
    min(year) AS first_year,
    max(year) AS last_year,
    first(title ORDER BY year) AS debut_title,
    first(year ORDER BY albums DESC, year) AS busiest_year,
    max(pause) AS longest_gap
FROM performers LEFT JOIN years USING (name)
GROUP BY name
