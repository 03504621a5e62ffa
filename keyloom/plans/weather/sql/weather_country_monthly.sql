WITH placed AS (
    SELECT coalesce(s.country_code, 'Unknown') AS country_code, year, month, r.weather_station,
        temperature::DOUBLE AS degrees,
        count(*) OVER (PARTITION BY r.weather_station, year, month) AS peers
    FROM raw_weather_data r LEFT JOIN weather_station s ON r.weather_station = s.id
    WHERE temperature BETWEEN -90 AND 60
)
SELECT country_code, year, month, count(*) AS readings,
    count(DISTINCT weather_station) AS stations, avg(degrees) AS reading_mean,
    sum(degrees / peers) / count(DISTINCT weather_station) AS station_mean
FROM placed
GROUP BY ALL
