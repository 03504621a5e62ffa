SELECT if(year < 2014, 'archive', 'live') AS location, weather_station, year, month,
    count(*) AS readings
FROM raw_weather_data
GROUP BY ALL
