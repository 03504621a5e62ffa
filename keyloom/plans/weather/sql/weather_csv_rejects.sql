WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM weather_lines
),
checked AS (
    SELECT *, list_position(list_transform(f[1:13], lambda x, i: CASE
        WHEN i = 1 THEN x <> ''
        WHEN i <= 5 THEN regexp_full_match(x, '[0-9]{1,4}')
        ELSE regexp_full_match(x, '-?[0-9]{1,6}(\.[0-9]+)?')
    END), false) AS faulty
    FROM split
)
SELECT line_id, file_name, line,
    CASE
        WHEN len(f) < 13 THEN 'too_few_fields'
        WHEN faulty = 1 THEN 'no_station'
        WHEN faulty <= 5 THEN 'bad_integer'
        ELSE 'bad_decimal'
    END AS reason,
    if(len(f) < 13, len(f) + 1, faulty)::INTEGER AS field_no
FROM checked
WHERE len(f) < 13 OR faulty IS NOT NULL
