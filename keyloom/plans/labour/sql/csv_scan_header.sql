WITH split AS (
    SELECT line_id, file_name, string_split(line, ',') AS f
    FROM unemployment_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) > 1
),
editions AS (
    SELECT
        line_id,
        file_name,
        try_cast(f[1] AS BIGINT) AS year,
        try_cast(f[2] AS INTEGER) AS civil_non_institutional_count,
        try_cast(f[3] AS INTEGER) AS civil_labor_count,
        try_cast(f[4] AS DOUBLE) AS labor_population_percentage,
        try_cast(f[5] AS INTEGER) AS employed_count,
        try_cast(f[6] AS DOUBLE) AS employed_percentage,
        try_cast(f[7] AS INTEGER) AS agriculture_part_count,
        try_cast(f[8] AS INTEGER) AS non_agriculture_part_count,
        try_cast(f[9] AS INTEGER) AS unemployed_count,
        try_cast(f[10] AS DOUBLE) AS unemployed_percentage_to_labor,
        try_cast(f[11] AS INTEGER) AS not_labor_count,
        nullif(f[12], '') AS footnotes
    FROM split
    WHERE len(list_filter(f[1:11], lambda x, i: CASE
        WHEN i IN (4, 6, 10) THEN regexp_full_match(x, '-?[0-9]{1,9}(\.[0-9]+)?')
        ELSE regexp_full_match(x, '-?[0-9]{1,9}')
    END)) = 11
)
SELECT * FROM editions
