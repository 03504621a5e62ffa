WITH written AS (
    SELECT DISTINCT name, country, gender, type, born, died, styles
    FROM performer_writes
    WHERE name IS NOT NULL
        AND write_id IN (SELECT max(write_id) FROM performer_writes GROUP BY name)
    UNION ALL
    SELECT * FROM performers ANTI JOIN performer_writes USING (name)
)
SELECT * FROM written
