WITH rings AS (
    SELECT gid, piece_no, ring_no, count()::INT + 1 AS vertices,
        sum(sqrt((q.x - p.x) ** 2 + (q.y - p.y) ** 2)) AS length,
        abs(sum((p.x - start.x) * (q.y - start.y) - (q.x - start.x) * (p.y - start.y))) / 2 AS ring_area
    FROM footprint_steps
    GROUP BY gid, piece_no, ring_no
)
SELECT *, sum(if(ring_no = 0, ring_area, -ring_area)) OVER (PARTITION BY gid, piece_no) AS piece_area FROM rings
