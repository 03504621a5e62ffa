WITH usable AS (
    SELECT *,
        CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS degrees,
        if(isfinite(one_hour_precip) AND one_hour_precip >= 0, one_hour_precip, 0)::DOUBLE AS rain
    FROM raw_weather_data
)
SELECT weather_station, year, month, day, count(*) AS readings,
    min(degrees) AS min_temperature, max(degrees) AS max_temperature,
    avg(degrees::DOUBLE) AS mean_temperature, sum(rain) AS precipitation
FROM usable
GROUP BY ALL
