SELECT title, performer, year, p.country AS performer_country, p.type AS performer_type
FROM albums JOIN performers p ON performer = name
