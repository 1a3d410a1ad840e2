SELECT gid, (count() + count(DISTINCT (piece_no, ring_no)))::INT AS vertices,
    min(p.x) AS xmin, min(p.y) AS ymin, max(p.x) AS xmax, max(p.y) AS ymax
FROM footprint_steps
GROUP BY gid
QUALIFY xmin <= (min(xmin) OVER () + max(xmax) OVER ()) / 2 AND ymin <= (min(ymin) OVER () + max(ymax) OVER ()) / 2
