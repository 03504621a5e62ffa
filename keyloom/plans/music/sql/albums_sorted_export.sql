SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, performer NULLS LAST, title) AS row_no,
    title, performer, year
FROM albums
