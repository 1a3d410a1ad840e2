SELECT DISTINCT gid AS building_gid FROM map_meetings WHERE is_building AND gid IS NOT NULL
