WITH timed AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
        THEN try(make_timestamp(year, month, day, hour, 0, 0)) END AS taken
    FROM raw_weather_data
),
usable AS (
    SELECT *,
        CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS degrees,
        if(isfinite(one_hour_precip) AND one_hour_precip >= 0, one_hour_precip, 0)::DOUBLE AS rain
    FROM timed WHERE taken IS NOT NULL
)
SELECT weather_station, year, month, day, hour, count(*) OVER span AS readings,
    avg(degrees::DOUBLE) OVER span AS mean_temperature, sum(rain) OVER span AS precipitation
FROM usable
WINDOW span AS (PARTITION BY weather_station ORDER BY taken RANGE INTERVAL 23 HOUR PRECEDING)
