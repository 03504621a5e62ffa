WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM weather_lines
),
parsed AS (
    SELECT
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
        try_cast(f[13] AS FLOAT) AS six_hour_precip,
        line_id
    FROM split
    WHERE f[1] <> ''
        AND len(list_filter(f[2:5], lambda x: regexp_full_match(x, '[0-9]{1,4}'))) = 4
        AND len(list_filter(f[6:13], lambda x: regexp_full_match(x, '-?[0-9]{1,6}(\.[0-9]+)?'))) = 8
),
latest AS (
    SELECT * FROM parsed
    QUALIFY line_id = max(line_id) OVER (PARTITION BY weather_station, year, month, day, hour)
),
effects AS (
    SELECT line_id, CASE
        WHEN r.weather_station IS NULL THEN 'added'
        WHEN l.temperature IS DISTINCT FROM r.temperature
            OR l.dewpoint IS DISTINCT FROM r.dewpoint
            OR l.pressure IS DISTINCT FROM r.pressure
            OR l.wind_direction IS DISTINCT FROM r.wind_direction
            OR l.wind_speed IS DISTINCT FROM r.wind_speed
            OR l.sky_condition IS DISTINCT FROM r.sky_condition
            OR l.one_hour_precip IS DISTINCT FROM r.one_hour_precip
            OR l.six_hour_precip IS DISTINCT FROM r.six_hour_precip THEN 'corrected'
        ELSE 'unchanged'
    END AS effect
    FROM latest l LEFT JOIN raw_weather_data r USING (weather_station, year, month, day, hour)
)
SELECT
    file_name,
    count(*) AS lines,
    count(*) FILTER (parsed.line_id IS NULL) AS rejected,
    count(*) FILTER (effect = 'added') AS added,
    count(*) FILTER (effect = 'corrected') AS corrected,
    count(*) FILTER (effect = 'unchanged') AS unchanged,
    count(parsed.line_id) FILTER (effect IS NULL) AS superseded
FROM weather_lines LEFT JOIN parsed USING (line_id) LEFT JOIN effects USING (line_id)
GROUP BY file_name
