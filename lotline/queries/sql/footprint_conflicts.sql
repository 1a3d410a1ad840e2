SELECT b.gid, count(DISTINCT osm_id) AS mapped_count, min(osm_id) AS first_osm_id, mapped_count > 0 AS conflicting,
    coalesce(bool_or(numbered), false) AS numbered
FROM buildings b LEFT JOIN map_meetings m ON m.gid = b.gid AND is_building
GROUP BY b.gid
