SELECT 'albums.performer' AS link, count(*) AS total_rows,
    count(*) - count(r.performer) AS null_rows,
    count(r.performer) - count(t.name) AS dangling_rows,
    count(DISTINCT r.performer) - count(DISTINCT t.name) AS dangling_values
FROM albums r LEFT JOIN performers t ON r.performer = t.name
UNION ALL
SELECT 'albums.country' AS link, count(*) AS total_rows,
    count(*) - count(r.country) AS null_rows,
    count(r.country) - count(t.name) AS dangling_rows,
    count(DISTINCT r.country) - count(DISTINCT t.name) AS dangling_values
FROM albums r LEFT JOIN countries t ON r.country = t.name
UNION ALL
SELECT 'performers.country' AS link, count(*) AS total_rows,
    count(*) - count(r.country) AS null_rows,
    count(r.country) - count(t.name) AS dangling_rows,
    count(DISTINCT r.country) - count(DISTINCT t.name) AS dangling_values
FROM performers r LEFT JOIN countries t ON r.country = t.name
UNION ALL
SELECT 'raw_weather_data.weather_station' AS link, count(*) AS total_rows,
    count(*) - count(r.weather_station) AS null_rows,
    count(r.weather_station) - count(t.id) AS dangling_rows,
    count(DISTINCT r.weather_station) - count(DISTINCT t.id) AS dangling_values
FROM raw_weather_data r LEFT JOIN weather_station t ON r.weather_station = t.id
UNION ALL
SELECT 'raw_weather_data.sky_condition' AS link, count(*) AS total_rows,
    count(*) - count(r.sky_condition) AS null_rows,
    count(r.sky_condition) - count(t.code) AS dangling_rows,
    count(DISTINCT r.sky_condition) - count(DISTINCT t.code) AS dangling_values
FROM raw_weather_data r LEFT JOIN sky_condition_lookup t ON r.sky_condition = t.code
