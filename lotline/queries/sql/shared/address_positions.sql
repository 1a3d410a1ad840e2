SELECT DISTINCT unnest(geom.pieces[1].rings[1][1])
FROM (SELECT geom FROM raw_addresses UNION ALL SELECT geom FROM address_edits)
WHERE len(geom.pieces) > 0
