SELECT country_code, year, month, day, count(*) AS readings, count(DISTINCT id) AS stations
FROM raw_weather_data r JOIN weather_station s ON r.weather_station = s.id
WHERE country_code IS NOT NULL
GROUP BY ALL
