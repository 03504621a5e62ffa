WITH timed AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
        THEN try(make_timestamp(year, month, day, hour, 0, 0)) END AS taken
    FROM raw_weather_data
),
frost_days AS (
    SELECT weather_station, taken::DATE AS frost_day, min(temperature) AS coldest
    FROM timed
    WHERE taken IS NOT NULL AND temperature >= -90 AND temperature < 0
    GROUP BY ALL
),
spells AS (
    SELECT *, frost_day
        - row_number() OVER (PARTITION BY weather_station ORDER BY frost_day)::INTEGER AS spell
    FROM frost_days
)
SELECT weather_station, min(frost_day)::VARCHAR AS first_day, max(frost_day)::VARCHAR AS last_day,
    count(*)::INTEGER AS days, min(coldest) AS coldest
FROM spells
GROUP BY weather_station, spell
HAVING count(*) >= 3
