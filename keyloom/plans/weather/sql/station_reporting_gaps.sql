WITH timed AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
        THEN try(make_timestamp(year, month, day, hour, 0, 0)) END AS taken
    FROM raw_weather_data
),
paired AS (
    SELECT weather_station, taken,
        lead(taken) OVER (PARTITION BY weather_station ORDER BY taken) AS next_taken
    FROM timed
    WHERE taken IS NOT NULL
)
SELECT weather_station, taken::VARCHAR AS last_seen, next_taken::VARCHAR AS next_seen,
    date_diff('hour', taken, next_taken) AS gap_hours
FROM paired
WHERE gap_hours > 6
