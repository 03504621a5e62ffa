SELECT name, p.country, count(title) AS album_count,
    row_number() OVER (PARTITION BY p.country ORDER BY count(title) DESC, name) AS rank
FROM performers p LEFT JOIN albums ON performer = name
WHERE p.country <> 'Unknown'
GROUP BY name, p.country
