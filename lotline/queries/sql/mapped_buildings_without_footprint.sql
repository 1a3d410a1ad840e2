SELECT osm_id, min(building) AS building, (
    SELECT count(DISTINCT a.gid) FROM kept_addresses a JOIN map_meetings m USING (x, y)
    WHERE m.osm_id = r.osm_id AND m.is_building
) AS addresses
FROM mapped_rows r
WHERE is_building AND len(geom.pieces) > 0
    AND osm_id NOT IN (SELECT osm_id FROM map_meetings WHERE is_building AND gid IS NOT NULL)
GROUP BY osm_id
