-- Which footprints and address positions meet which mapped rows. A position is a ring of one step.
WITH steps AS MATERIALIZED (
    SELECT {row_id: row_id, gid: NULL::BIGINT, x: NULL::DOUBLE, y: NULL::DOUBLE} AS shape, piece_no,
        ring[1] AS start, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM (
        SELECT row_id, piece_no, unnest(piece.rings) AS ring
        FROM mapped_rows, unnest(geom.pieces) WITH ORDINALITY AS pieces(piece, piece_no)
    )
    UNION ALL
    SELECT {row_id: NULL, gid: gid, x: NULL, y: NULL}, piece_no, if(p = start, a.on_map, NULL), a.on_map, b.on_map
    FROM footprint_steps
    JOIN projected_positions a ON a.x = p.x AND a.y = p.y
    JOIN projected_positions b ON b.x = q.x AND b.y = q.y
    UNION ALL
    SELECT {row_id: NULL, gid: NULL, x: x, y: y}, 0, on_map, on_map, on_map
    FROM address_positions JOIN projected_positions USING (x, y)
), boxes AS MATERIALIZED (
    SELECT shape, min(p.x) AS xmin, max(p.x) AS xmax, min(p.y) AS ymin, max(p.y) AS ymax FROM steps GROUP BY shape
), near AS MATERIALIZED (
    SELECT c.shape AS city, m.shape AS mapped, c.ymin, c.ymax
    FROM boxes c JOIN boxes m ON c.xmin <= m.xmax AND m.xmin <= c.xmax AND c.ymin <= m.ymax AND m.ymin <= c.ymax
    WHERE c.shape.row_id IS NULL AND m.shape.row_id IS NOT NULL
), level_steps AS MATERIALIZED (
    SELECT * FROM near JOIN steps ON shape = mapped WHERE least(p.y, q.y) <= ymax AND greatest(p.y, q.y) >= ymin
), tested AS MATERIALIZED (
    SELECT *,
        sign((b.x - a.x) * (u.y - a.y) - (b.y - a.y) * (u.x - a.x)) AS side_u,
        sign((b.x - a.x) * (v.y - a.y) - (b.y - a.y) * (v.x - a.x)) AS side_v,
        sign((v.x - u.x) * (a.y - u.y) - (v.y - u.y) * (a.x - u.x)) AS side_a,
        sign((v.x - u.x) * (b.y - u.y) - (v.y - u.y) * (b.x - u.x)) AS side_b,
        side_u * side_v <= 0 AND side_a * side_b <= 0
            AND least(a.x, b.x) <= greatest(u.x, v.x) AND least(u.x, v.x) <= greatest(a.x, b.x)
            AND least(a.y, b.y) <= greatest(u.y, v.y) AND least(u.y, v.y) <= greatest(a.y, b.y) AS touch,
        a = city_start AND (u.y > a.y) != (v.y > a.y) AND side_a * (v.y - u.y) > 0 AS city_ray,
        u = mapped_start AND (a.y > u.y) != (b.y > u.y) AND side_u * (b.y - a.y) > 0 AS mapped_ray
    FROM (
        SELECT city, c.piece_no AS city_piece, c.start AS city_start, c.p AS a, c.q AS b,
            mapped, m.piece_no AS mapped_piece, m.start AS mapped_start, m.p AS u, m.q AS v
        FROM level_steps m JOIN steps c ON c.shape = city
    )
    WHERE touch OR city_ray OR mapped_ray
)
SELECT city.gid, city.x, city.y, r.* EXCLUDE (geom)
FROM (
    SELECT city, mapped FROM tested WHERE touch
    UNION
    SELECT city, mapped FROM tested WHERE city_ray GROUP BY city, mapped, a, b, mapped_piece HAVING count() % 2 = 1
    UNION
    SELECT city, mapped FROM tested WHERE mapped_ray GROUP BY city, mapped, u, v, city_piece HAVING count() % 2 = 1
) JOIN mapped_rows r ON r.row_id = mapped.row_id
