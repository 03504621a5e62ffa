WITH written AS (
    SELECT DISTINCT name, country, gender, type, born, died, styles
    FROM performer_writes
    WHERE name IS NOT NULL
        AND write_id IN (SELECT max(write_id) FROM performer_writes GROUP BY name)
    UNION ALL
    SELECT * FROM performers ANTI JOIN performer_writes USING (name)
),
distribution AS (
    SELECT CASE type WHEN 'Person' THEN 'artist' ELSE 'group' END AS type, style, count(*) AS count
    FROM (SELECT type, unnest(styles) AS style FROM written WHERE type IN ('Person', 'Group'))
    WHERE style IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM distribution
