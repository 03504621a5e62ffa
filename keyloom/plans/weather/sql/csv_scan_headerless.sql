WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM weather_lines
),
parsed AS (
    SELECT
        line_id,
        file_name,
        f[1] AS weather_station,
        try_cast(f[2] AS INTEGER) AS year,
        try_cast(f[3] AS INTEGER) AS month,
        try_cast(f[4] AS INTEGER) AS day,
        try_cast(f[5] AS INTEGER) AS hour,
        try_cast(f[6] AS FLOAT) AS temperature,
        try_cast(f[7] AS FLOAT) AS dewpoint,
        try_cast(f[8] AS FLOAT) AS pressure,
        trunc(try_cast(f[9] AS FLOAT))::INTEGER AS wind_direction,
        try_cast(f[10] AS FLOAT) AS wind_speed,
        trunc(try_cast(f[11] AS FLOAT))::BIGINT AS sky_condition,
        try_cast(f[12] AS FLOAT) AS one_hour_precip,
        try_cast(f[13] AS FLOAT) AS six_hour_precip
    FROM split
    WHERE f[1] <> ''
        AND len(list_filter(f[2:5], lambda x: regexp_full_match(x, '[0-9]{1,4}'))) = 4
        AND len(list_filter(f[6:13], lambda x: regexp_full_match(x, '-?[0-9]{1,6}(\.[0-9]+)?'))) = 8
)
SELECT * FROM parsed
