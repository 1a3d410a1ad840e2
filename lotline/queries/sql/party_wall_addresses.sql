SELECT address_gid, count() AS buildings, min(building_gid) AS first_building_gid,
    max(building_gid) AS last_building_gid, count() FILTER (taken) AS taken_by
FROM tenancies
GROUP BY address_gid
HAVING count() > 1
