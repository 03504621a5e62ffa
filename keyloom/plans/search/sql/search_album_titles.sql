SELECT search, title, performer, year
FROM (VALUES ('Night River'), ('Blue Night Live'), ('night'), ('Café')) AS searches(search)
JOIN albums ON list_has_all(regexp_extract_all(title, '[\pL\pN]+'), string_split(search, ' '))
