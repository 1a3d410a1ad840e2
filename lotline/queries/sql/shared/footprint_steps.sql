SELECT gid, piece_no, ring_no, ring[1] AS start, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
FROM footprint_rings
