WITH candidates(table_name, leading_key) AS (
    VALUES
        ('albums', 'performer'),
        ('albums', 'country,year'),
        ('performers', 'country'),
        ('raw_weather_data', 'weather_station'),
        ('raw_weather_data', 'year,month'),
        ('messages', 'user_id')
),
sizes(table_name, leading_key, keyed, size) AS (
    SELECT 'albums', 'performer', performer IS NOT NULL, count(*)
    FROM albums GROUP BY performer
    UNION ALL
    SELECT 'albums', 'country,year', country IS NOT NULL AND year IS NOT NULL, count(*)
    FROM albums GROUP BY country, year
    UNION ALL
    SELECT 'performers', 'country', country IS NOT NULL, count(*)
    FROM performers GROUP BY country
    UNION ALL
    SELECT 'raw_weather_data', 'weather_station', weather_station IS NOT NULL, count(*)
    FROM raw_weather_data GROUP BY weather_station
    UNION ALL
    SELECT 'raw_weather_data', 'year,month', year IS NOT NULL AND month IS NOT NULL, count(*)
    FROM raw_weather_data GROUP BY year, month
    UNION ALL
    SELECT 'messages', 'user_id', user_id IS NOT NULL, count(*)
    FROM messages GROUP BY user_id
)
SELECT
    table_name,
    leading_key,
    count(*) FILTER (keyed) AS groups,
    avg(size) FILTER (keyed) AS mean_rows,
    max(size) FILTER (keyed) AS largest_rows,
    max(size) FILTER (keyed) / sum(size) FILTER (keyed) AS largest_share,
    coalesce(sum(size) FILTER (NOT keyed), 0)::BIGINT AS unkeyed_rows
FROM candidates LEFT JOIN sizes USING (table_name, leading_key)
GROUP BY ALL
