SELECT gid, piece_no, ring_no, vertex_no, on_map.x, on_map.y
FROM (SELECT *, (generate_subscripts(ring, 1) - 1)::INT AS vertex_no, unnest(ring) AS p FROM footprint_rings)
JOIN projected_positions ON x = p.x AND y = p.y
