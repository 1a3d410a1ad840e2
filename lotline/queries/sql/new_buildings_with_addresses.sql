SELECT b.gid AS building_gid, t.address_gid, 'yes' AS building, housenumber, street, postcode
FROM buildings b
LEFT JOIN tenancies t ON t.building_gid = b.gid AND t.taken
LEFT JOIN address_tags a ON a.gid = t.address_gid
WHERE b.gid NOT IN (SELECT * FROM conflicting_footprints)
