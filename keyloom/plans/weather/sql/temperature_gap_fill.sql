WITH timed AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
        THEN try(make_timestamp(year, month, day, hour, 0, 0)) END AS taken
    FROM raw_weather_data
),
paired AS (
    SELECT weather_station, taken, temperature::DOUBLE AS degrees,
        lead(temperature::DOUBLE) OVER series AS next_degrees,
        date_diff('hour', taken, lead(taken) OVER series) AS gap
    FROM timed
    WHERE taken IS NOT NULL AND temperature BETWEEN -90 AND 60
    WINDOW series AS (PARTITION BY weather_station ORDER BY taken)
),
hourly AS (
    SELECT weather_station, taken + to_hours(step) AS moment, step > 0 AS filled,
        if(step = 0, degrees, degrees + (next_degrees - degrees) * step / gap) AS on_line
    FROM (SELECT *, unnest(range(if(gap <= 6, gap, 1))) AS step FROM paired)
)
SELECT weather_station, year(moment)::INTEGER AS year, month(moment)::INTEGER AS month,
    day(moment)::INTEGER AS day, hour(moment)::INTEGER AS hour,
    round(on_line, 4) AS temperature, filled
FROM hourly
