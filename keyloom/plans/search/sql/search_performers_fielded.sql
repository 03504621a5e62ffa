SELECT *
FROM performers
WHERE type = 'Person' AND country = 'Veldora' AND list_has_all(
    regexp_extract_all(array_to_string(styles, ' '), '[\pL\pN]+'), ['Deep', 'Drift']
)
