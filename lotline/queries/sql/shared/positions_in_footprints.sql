WITH boxes AS (
    SELECT gid, min(p.x) AS xmin, max(p.x) AS xmax, min(p.y) AS ymin, max(p.y) AS ymax FROM footprint_steps GROUP BY gid
), near AS MATERIALIZED (
    SELECT x, y, gid FROM address_positions JOIN boxes ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
), pieces AS (
    SELECT x, y, gid,
        bool_or(side = 0 AND (x - p.x) * (x - q.x) <= 0 AND (y - p.y) * (y - q.y) <= 0) AS on_outline,
        count_if((p.y > y) != (q.y > y) AND side * (q.y - p.y) > 0) % 2 = 1 AS inside
    FROM (
        SELECT *, (q.x - p.x) * (y - p.y) - (q.y - p.y) * (x - p.x) AS side FROM near JOIN footprint_steps USING (gid)
    )
    GROUP BY x, y, gid, piece_no
)
SELECT x, y, gid AS building_gid, bool_or(on_outline) AS on_outline FROM pieces WHERE on_outline OR inside GROUP BY ALL
