SELECT printf('%d-%02d', year, month) AS year_month,
    avg(temperature::DOUBLE) FILTER (isfinite(temperature)) AS temperature,
    avg(pressure::DOUBLE) FILTER (isfinite(pressure)) AS pressure
FROM raw_weather_data r JOIN weather_station s ON r.weather_station = s.id
WHERE s.country_code = 'FR' AND month BETWEEN 3 AND 6
GROUP BY year, month
ORDER BY year_month
