SELECT *
FROM albums
WHERE list_contains(regexp_extract_all(title, '[\pL\pN]+'), 'Night')
    AND list_contains(regexp_extract_all(performer, '[\pL\pN]+'), 'Band')
    AND country = 'Veldora' AND status = 'Official' AND year BETWEEN 1970 AND 2009
