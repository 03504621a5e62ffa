WITH tail AS (
    SELECT performer, count(*) AS album_count
    FROM albums
    WHERE performer IS NOT NULL
    GROUP BY performer
    ORDER BY album_count DESC, performer
    OFFSET 10
)
SELECT *, album_count / sum(album_count) OVER () AS tail_share FROM tail
