WITH lines AS (
    SELECT gid, unnest([piece.rings[1] FOR piece IN geom.pieces]) AS line FROM centerlines
), steps AS MATERIALIZED (
    SELECT gid, unnest(line[:-2]) AS p, unnest(line[2:]) AS q FROM lines
), measured AS (
    SELECT a.gid, s.gid AS centerline_gid, q.x - p.x AS dx, q.y - p.y AS dy, a.x - p.x AS px, a.y - p.y AS py,
        least(greatest((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along,
        sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2) AS distance
    FROM kept_addresses a
    JOIN steps s ON a.x BETWEEN least(p.x, q.x) - 200 AND greatest(p.x, q.x) + 200
        AND a.y BETWEEN least(p.y, q.y) - 200 AND greatest(p.y, q.y) + 200
)
SELECT gid, centerline_gid, min(distance) AS distance_ft FROM measured WHERE distance <= 200 GROUP BY ALL
