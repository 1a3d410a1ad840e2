SELECT a.*, t.building_gid,
    CASE
        WHEN verdict != 'kept' THEN 'filtered'
        WHEN t.building_gid IS NOT NULL THEN 'attached'
        WHEN t.address_gid IS NOT NULL THEN 'shared_addresses'
        WHEN place = 'new_building' THEN 'repeat'
        ELSE coalesce(place, 'empty_lot')
    END AS fate
FROM judged_addresses a
LEFT JOIN position_places USING (x, y)
LEFT JOIN (
    SELECT address_gid, min(building_gid) FILTER (taken) AS building_gid FROM tenancies GROUP BY address_gid
) t ON t.address_gid = a.gid
