SELECT country_code, sky_condition, condition AS label, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM raw_weather_data r
JOIN weather_station s ON r.weather_station = s.id
LEFT JOIN sky_condition_lookup ON sky_condition = code
WHERE country_code IS NOT NULL AND sky_condition IS NOT NULL
GROUP BY country_code, sky_condition, condition
