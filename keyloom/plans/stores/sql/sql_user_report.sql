WITH sectors(sector, first_degree, last_degree) AS (
    VALUES ('N', 0, 22), ('NE', 23, 67), ('E', 68, 112), ('SE', 113, 157), ('S', 158, 202),
        ('SW', 203, 247), ('W', 248, 292), ('NW', 293, 337), ('N', 338, 360)
),
winds AS (
    SELECT country_code, if(wind_speed = 0, 'calm', sector) AS sector, wind_speed::DOUBLE AS speed
    FROM raw_weather_data AS reading
    JOIN weather_station AS station ON reading.weather_station = station.id
    LEFT JOIN sectors ON wind_direction BETWEEN first_degree AND last_degree
    WHERE country_code IS NOT NULL AND wind_speed BETWEEN 0 AND 120
)
SELECT country_code, sector, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share,
    avg(speed) AS mean_speed
FROM winds
WHERE sector IS NOT NULL
GROUP BY country_code, sector
