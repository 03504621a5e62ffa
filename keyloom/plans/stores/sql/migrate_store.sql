WITH rekeyed AS (
    SELECT * REPLACE (trim(title, ' ') AS title)
    FROM albums
    WHERE performer IS NOT NULL
    QUALIFY albums.title = min(albums.title) OVER (PARTITION BY performer, trim(albums.title, ' '))
),
counted AS (
    SELECT 'performers' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM performers
    UNION ALL BY NAME
    SELECT 'albums' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM rekeyed
    UNION ALL BY NAME
    SELECT 'countries' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM countries
    UNION ALL BY NAME
    SELECT 'weather_station' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM weather_station
    UNION ALL BY NAME
    SELECT 'raw_weather_data' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM raw_weather_data
    UNION ALL BY NAME
    SELECT 'sky_condition_lookup' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM sky_condition_lookup
    UNION ALL BY NAME
    SELECT 'unemployment_stats' AS table_name, count(*) AS stored,
        [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM unemployment_stats
)
SELECT table_name, column_name, stored,
    if(table_name = 'albums', (SELECT count(*) FROM albums) - stored, 0) AS set_aside,
    stored - counts[1] AS nulls,
    counts[2] AS distinct_values
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, stored)) INTO NAME column_name VALUE counts)
