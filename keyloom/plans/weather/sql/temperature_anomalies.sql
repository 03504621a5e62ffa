SELECT weather_station, year, month, day, hour, temperature,
    avg(temperature::DOUBLE) OVER peers AS usual,
    (temperature::DOUBLE - usual) / stddev_pop(temperature::DOUBLE) OVER peers AS z_score
FROM raw_weather_data
WHERE temperature BETWEEN -90 AND 60
WINDOW peers AS (PARTITION BY weather_station, month)
QUALIFY count(*) OVER peers >= 30 AND min(temperature) OVER peers < max(temperature) OVER peers
    AND abs(z_score) > 3
