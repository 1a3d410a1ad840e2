SELECT gid AS building_gid, coalesce(sum(points), 0)::BIGINT AS points, count(address_gid) AS addresses,
    min(address_gid) AS first_address_gid, max(address_gid) AS last_address_gid, addresses = 1 AS single
FROM buildings LEFT JOIN tenancies t ON t.building_gid = gid
WHERE gid NOT IN (SELECT * FROM conflicting_footprints)
GROUP BY gid
