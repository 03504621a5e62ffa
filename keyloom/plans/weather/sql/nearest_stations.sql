WITH located AS (
    SELECT id, radians(lat::DOUBLE) AS phi, radians(long::DOUBLE) AS theta
    FROM weather_station
    WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
),
distances AS (
    SELECT a.id, b.id AS neighbour_id, round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin((b.phi - a.phi) / 2), 2)
            + cos(a.phi) * cos(b.phi) * pow(sin((b.theta - a.theta) / 2), 2)
    ))))::BIGINT AS distance_m
    FROM located a JOIN located b ON a.id <> b.id
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id)::INTEGER AS rank,
    neighbour_id, distance_m
FROM distances
QUALIFY rank <= 3
