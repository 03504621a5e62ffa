SELECT DISTINCT style, performer
FROM (SELECT unnest(styles) AS style, name AS performer FROM performers)
WHERE style IS NOT NULL
