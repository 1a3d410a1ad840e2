SELECT x, y, arg_min(place, rank) AS place, min(building_gid) AS building_gid
FROM (
    SELECT x, y, 1 AS rank, 'new_building' AS place, building_gid
    FROM positions_in_footprints ANTI JOIN conflicting_footprints USING (building_gid)
    UNION ALL SELECT x, y, 2, 'already_addressed', NULL FROM map_meetings WHERE is_building AND numbered
    UNION ALL SELECT x, y, 3, 'for_existing', NULL FROM map_meetings WHERE is_building
    UNION ALL SELECT x, y, 3, 'for_existing', NULL FROM positions_in_footprints
)
GROUP BY x, y
