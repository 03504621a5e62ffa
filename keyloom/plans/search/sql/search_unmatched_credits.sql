WITH credits AS (
    SELECT performer AS credit, count(*) AS album_count
    FROM albums ANTI JOIN performers ON performer = name
    WHERE performer IS NOT NULL
    GROUP BY performer
),
words AS (
    SELECT text, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS word
    FROM (SELECT credit AS text FROM credits UNION SELECT name FROM performers)
),
terms AS (
    SELECT text, lower(word) AS term, count(*) OVER (PARTITION BY text) AS size
    FROM words
    GROUP BY text, lower(word)
),
matches AS (
    SELECT c.text AS credit, n.text AS name, n.size
    FROM terms c JOIN terms n USING (term)
    WHERE c.text IN (SELECT credit FROM credits) AND n.text IN (SELECT name FROM performers)
    GROUP BY c.text, n.text, c.size, n.size
    HAVING count(*) = c.size
)
SELECT credit, album_count, count(name) AS candidates, first(name ORDER BY size, name) AS best_name
FROM credits LEFT JOIN matches USING (credit)
GROUP BY credit, album_count
