WITH timed AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
        THEN try(make_timestamp(year, month, day, hour, 0, 0)) END AS taken
    FROM raw_weather_data
),
flagged AS (
    SELECT
        weather_station,
        temperature,
        taken IS NULL AS time_fault,
        temperature NOT BETWEEN -90 AND 60 AS temperature_fault,
        pressure NOT BETWEEN 850 AND 1100 AS pressure_fault,
        wind_direction NOT BETWEEN 0 AND 360 OR wind_speed NOT BETWEEN 0 AND 120 AS wind_fault
    FROM timed
)
SELECT
    weather_station,
    count(*) AS readings,
    count(*) FILTER (time_fault) AS bad_time,
    count(*) FILTER (temperature_fault) AS bad_temperature,
    count(*) FILTER (pressure_fault) AS bad_pressure,
    count(*) FILTER (wind_fault) AS bad_wind,
    count(*) FILTER (time_fault OR temperature_fault OR pressure_fault OR wind_fault) AS faulty,
    count(*) FILTER (temperature IS NULL) AS no_temperature
FROM flagged
GROUP BY weather_station
