SELECT DISTINCT edit_id, gid, coalesce(place, 'empty_lot') AS place, building_gid
FROM address_edits
LEFT JOIN position_places ON x = geom.pieces[1].rings[1][1].x AND y = geom.pieces[1].rings[1][1].y
WHERE edit_kind != 'delete'
    AND addrpt_src NOT IN ('intersection', 'Campus_bldg', 'dpw_AddrPts', 'lightrail', 'subway_sta')
    AND full_addr != '0' AND addr_unit IS NULL AND addr_numbe IS NOT NULL AND st_name IS NOT NULL
