SELECT r.osm_id, count(DISTINCT a.gid) AS addresses, count(DISTINCT m.gid) AS footprints,
    count(DISTINCT c.building_gid) AS conflicting, (footprints - conflicting) / nullif(footprints, 0) AS new_share
FROM mapped_rows r
LEFT JOIN map_meetings m USING (row_id)
LEFT JOIN kept_addresses a USING (x, y)
LEFT JOIN conflicting_footprints c ON c.building_gid = m.gid
WHERE NOT r.is_building
GROUP BY r.osm_id
