WITH pieces AS (
    SELECT gid, generate_subscripts(geom.pieces, 1) - 1 AS piece_no, unnest(geom.pieces).rings AS rings FROM buildings
)
SELECT gid, piece_no::INT AS piece_no, (generate_subscripts(rings, 1) - 1)::INT AS ring_no, unnest(rings) AS ring
FROM pieces
