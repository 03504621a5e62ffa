SELECT
    weather_station,
    row_number() OVER (
        PARTITION BY weather_station ORDER BY year DESC, month DESC, day DESC, hour DESC
    )::INTEGER AS rank,
    year, month, day, hour, temperature, pressure
FROM raw_weather_data
QUALIFY rank <= 24
