SELECT country, year, title,
    row_number() OVER (PARTITION BY country, year ORDER BY title) AS rank, performer, status
FROM albums
WHERE country IN ('Veldora', 'Téravie', 'Korr/Venn') AND year BETWEEN 1990 AND 1999
